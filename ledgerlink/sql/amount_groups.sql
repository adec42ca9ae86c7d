SELECT acct_key, trx_dt, mcc_cd, dbc_key, dbc_id, trx_country_cd, trx_city_nm, chnl_cd,
       amt AS match_amount, max(trx_auth_type_cd) AS max_trx_auth_type_cd,
       max(trx_device_cd) AS max_trx_device_cd, max(trx_address_nm) AS max_trx_address_nm,
       max(saddr) AS max_stripped_address, count(*) AS n_card_rows
FROM {{pruned_card_rows}} WHERE dbc_key IS NOT NULL
GROUP BY acct_key, trx_dt, mcc_cd, dbc_key, dbc_id, trx_country_cd, trx_city_nm, chnl_cd, amt
