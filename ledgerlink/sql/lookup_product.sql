SELECT p.crnt_acct_trx_key, p.prd_key, p.sys_cd, pr.prd_lvl4_cd, pr.start_dt
FROM acct_postings p
LEFT JOIN product_hierarchy pr
  ON p.prd_key = pr.prd_key AND p.sys_cd = pr.sys_cd
 AND pr.start_dt <= DATE '2021-10-31' AND pr.end_dt >= DATE '2021-10-31'
WHERE p.due_dt = DATE '2021-10-31'
