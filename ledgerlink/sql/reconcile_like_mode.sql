WITH cc AS MATERIALIZED ({{card_candidates}}), ag AS MATERIALIZED ({{amount_groups}}),
tg AS MATERIALIZED ({{total_groups}}),
o AS (
  SELECT cc.*, CASE WHEN NOT eligible THEN 'no_card_activity' WHEN n1_like = 1 THEN 'pass1'
                    WHEN n2 = 1 THEN 'pass2' WHEN n3 = 1 THEN 'pass3' WHEN n3 >= 2 THEN 'ambiguous' ELSE 'unmatched' END AS outcome
  FROM cc
)
SELECT o.crnt_acct_trx_key, o.due_dt, o.sys_cd, o.acct_key, o.bank_id, o.kir_branch_id, o.contract_id, o.acct_id, o.trx_num, o.frst_acct_id, o.frst_acct_key, o.main_acct_id, o.prd_key, o.prd_type_cd, o.prd_id, o.subprd_id, o.trx_ts, o.trx_dt, o.acc_dt, o.chnl_cd, o.trx_cd, o.acc_type_num, o.short_title, o.title, o.acct_cur_cd, o.cur_cd, o.value_dt, o.trx_cur_rt, o.trx_amt_pln, o.trx_amt_cur, o.bal_amt_pln, o.bal_amt_cur, o.sender_acct_key, o.sender_acct_id, o.sender_orig_acct_id, o.sender_nm_address, o.receiver_acct_key, o.receiver_acct_id, o.receiver_orig_acct_id, o.receiver_nm_address, o.tech_etl_pkg_cd, o.tech_insert_id, o.tech_insert_ts, o.tech_acc_dt,
       coalesce(a1.dbc_key, a2.dbc_key, a3.dbc_key) AS dbc_key,
       coalesce(a1.mcc_cd, a2.mcc_cd, a3.mcc_cd) AS mcc_cd,
       coalesce(a1.dbc_id, a2.dbc_id, a3.dbc_id) AS dbc_id,
       coalesce(a1.chnl_cd, a2.chnl_cd, a3.chnl_cd) AS dbc_chnl_cd,
       coalesce(a1.trx_country_cd, a2.trx_country_cd, a3.trx_country_cd) AS trx_country_cd,
       coalesce(a1.trx_city_nm, a2.trx_city_nm, a3.trx_city_nm) AS trx_city_nm,
       coalesce(a1.max_trx_address_nm, a2.max_trx_address_nm, a3.max_trx_address_nm) AS trx_address_nm,
       coalesce(a1.max_trx_auth_type_cd, a2.max_trx_auth_type_cd, a3.max_trx_auth_type_cd) AS trx_auth_type_cd,
       coalesce(a1.max_trx_device_cd, a2.max_trx_device_cd, a3.max_trx_device_cd) AS trx_device_cd,
       o.outcome
FROM o
LEFT JOIN ag a1 ON o.outcome = 'pass1' AND a1.acct_key = o.acct_key AND a1.trx_dt = o.value_dt
                AND a1.match_amount = o.amt AND coalesce(o.ntitle LIKE trim(a1.trx_city_nm, ' '), false) AND coalesce(a1.max_stripped_address LIKE o.stitle, false)
LEFT JOIN tg a2 ON o.outcome = 'pass2' AND a2.acct_key = o.acct_key AND a2.trx_dt = o.value_dt
                AND a2.sum_amount = o.amt
LEFT JOIN ag a3 ON o.outcome = 'pass3' AND a3.acct_key = o.acct_key
UNION ALL
SELECT crnt_acct_trx_key, due_dt, sys_cd, acct_key, bank_id, kir_branch_id, contract_id, acct_id, trx_num, frst_acct_id, frst_acct_key, main_acct_id, prd_key, prd_type_cd, prd_id, subprd_id, trx_ts, trx_dt, acc_dt, chnl_cd, trx_cd, acc_type_num, short_title, title, acct_cur_cd, cur_cd, value_dt, trx_cur_rt, trx_amt_pln, trx_amt_cur, bal_amt_pln, bal_amt_cur, sender_acct_key, sender_acct_id, sender_orig_acct_id, sender_nm_address, receiver_acct_key, receiver_acct_id, receiver_orig_acct_id, receiver_nm_address, tech_etl_pkg_cd, tech_insert_id, tech_insert_ts, tech_acc_dt, CAST(NULL AS BIGINT) AS dbc_key, CAST(NULL AS VARCHAR) AS mcc_cd, CAST(NULL AS VARCHAR) AS dbc_id, CAST(NULL AS VARCHAR) AS dbc_chnl_cd, CAST(NULL AS VARCHAR) AS trx_country_cd, CAST(NULL AS VARCHAR) AS trx_city_nm, CAST(NULL AS VARCHAR) AS trx_address_nm, CAST(NULL AS VARCHAR) AS trx_auth_type_cd, CAST(NULL AS VARCHAR) AS trx_device_cd, 'passthrough' AS outcome
FROM {{classified_rows}} WHERE route = 'passthrough'
