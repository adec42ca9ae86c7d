SELECT trx_key, due_dt, acct_key, dbc_key, dbc_id, trx_dt, trx_ts, acc_ts, mcc_cd, chnl_cd, trx_country_cd, trx_city_nm, trx_address_nm, trx_auth_type_cd, trx_device_cd, trx_stlmt_amt_pln, trx_src_amt_pln, trx_amt_pln, trx_amt_cur, trx_src_amt_cur, trx_stlmt_amt_cur, trx_stlmt_cur_rt, sys_cd, trx_cd, trx_type_cd, trx_cat_cd, trx_cur_cd, trx_src_cur_cd, trx_stlmt_cur_cd, acc_method_cd, acc_type_cd, dbc_type_cd, dbc_prd_type_cd, prd_type_cd, institution_cd, tech_etl_pkg_cd, multi_cur_flg, trx_id, acct_id, ext_acct_id, bank_id, kir_branch_id, contract_id, prd_key, prd_id, subprd_id, dbc_prd_key, dbc_prd_id, dbc_subprd_id, tech_insert_id, tech_insert_ts FROM card_trx c
WHERE c.due_dt = DATE '2021-10-31'
  AND NOT EXISTS (SELECT 1 FROM {{classified_rows}} p
                  WHERE p.route = 'card' AND p.acct_key = c.acct_key AND p.value_dt = c.trx_dt)
