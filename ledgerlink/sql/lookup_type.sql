SELECT p.crnt_acct_trx_key, p.trx_cd, p.sys_cd, t.cat_data_prep_cd, t.start_dt
FROM acct_postings p
LEFT JOIN trx_type_dict t
  ON p.trx_cd = t.trx_cd AND p.sys_cd = t.sys_cd
 AND t.start_dt <= DATE '2021-10-31' AND t.end_dt >= DATE '2021-10-31'
WHERE p.due_dt = DATE '2021-10-31'
