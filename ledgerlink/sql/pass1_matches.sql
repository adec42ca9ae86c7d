SELECT crnt_acct_trx_key, acct_key, value_dt, trx_amt_pln, dbc_key, mcc_cd, dbc_id, dbc_chnl_cd, trx_country_cd, trx_city_nm, trx_address_nm, trx_auth_type_cd, trx_device_cd
FROM {{reconcile}} WHERE outcome = 'pass1'
