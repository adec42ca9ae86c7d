-- The ledger of load date 2021-10-31, stated row by row: every posting row is
-- classified, its candidates in each pass are counted directly, and the first
-- pass with exactly one candidate supplies the card attributes.
WITH p AS MATERIALIZED (
  SELECT *, row_number() OVER () AS rid FROM acct_postings WHERE due_dt = DATE '2021-10-31'
), ty AS (
  SELECT * FROM trx_type_dict WHERE start_dt <= DATE '2021-10-31' AND end_dt >= DATE '2021-10-31'
), pr AS (
  SELECT * FROM product_hierarchy WHERE start_dt <= DATE '2021-10-31' AND end_dt >= DATE '2021-10-31'
), cls AS MATERIALIZED (
  SELECT p.*, ty.cat_data_prep_cd AS cat, pr.prd_lvl4_cd AS lvl,
         row_number() OVER () AS cid
  FROM p
  LEFT JOIN pr ON p.prd_key = pr.prd_key AND p.sys_cd = pr.sys_cd
  LEFT JOIN ty ON p.trx_cd = ty.trx_cd AND p.sys_cd = ty.sys_cd
), routed AS (
  SELECT *, CASE
      WHEN cat = 'MCC' THEN 'card'
      WHEN cat = 'PTH' AND lvl = 'TECH' THEN 'technical'
      WHEN cat IS NOT NULL AND cat NOT IN ('MCC', 'PTH') THEN 'passthrough'
      WHEN cat = 'PTH' AND lvl IS NOT NULL THEN 'passthrough'
      ELSE 'unclassified' END AS route
  FROM cls
), cp AS MATERIALIZED (
  SELECT *, round(abs(trx_amt_pln), 0) AS amt, upper(trim(title, ' ')) AS ntitle,
         translate(title, ' -*#$,.%[]''"', '') AS stitle
  FROM routed WHERE route = 'card'
), c AS (
  SELECT *, round(abs(coalesce(trx_stlmt_amt_pln, trx_src_amt_pln, 0)), 0) AS amt,
         translate(trx_address_nm, ' -*#$,.%[]''"', '') AS saddr
  FROM card_trx WHERE due_dt = DATE '2021-10-31'
), pruned AS (
  SELECT * FROM c
  WHERE EXISTS (SELECT 1 FROM cp WHERE cp.acct_key = c.acct_key AND cp.value_dt = c.trx_dt)
), ag AS (
  SELECT acct_key, trx_dt, mcc_cd, dbc_key, dbc_id, trx_country_cd, trx_city_nm, chnl_cd, amt,
         max(trx_auth_type_cd) AS auth, max(trx_device_cd) AS device, max(trx_address_nm) AS addr,
         max(saddr) AS saddr
  FROM pruned WHERE dbc_key IS NOT NULL
  GROUP BY ALL
), tg AS (
  SELECT acct_key, trx_dt, mcc_cd, dbc_key, dbc_id, trx_country_cd, trx_city_nm, chnl_cd,
         sum(amt) AS total, max(trx_auth_type_cd) AS auth, max(trx_device_cd) AS device,
         max(trx_address_nm) AS addr
  FROM pruned WHERE dbc_key IS NOT NULL
  GROUP BY ALL
), elig AS (
  SELECT cp.cid, EXISTS (SELECT 1 FROM pruned x WHERE x.acct_key = cp.acct_key
                         AND x.trx_dt = cp.value_dt) AS eligible
  FROM cp
), c1 AS (
  SELECT cp.cid, ag.* FROM cp JOIN ag
    ON ag.acct_key = cp.acct_key AND ag.trx_dt = cp.value_dt AND ag.amt = cp.amt
   AND length(trim(ag.trx_city_nm, ' ')) > 0 AND contains(cp.ntitle, trim(ag.trx_city_nm, ' '))
   AND length(cp.stitle) > 0 AND contains(ag.saddr, cp.stitle)
), c2 AS (
  SELECT cp.cid, tg.* FROM cp JOIN tg
    ON tg.acct_key = cp.acct_key AND tg.trx_dt = cp.value_dt AND tg.total = cp.amt
), c3 AS (
  SELECT cp.cid, ag.* FROM cp JOIN ag ON ag.acct_key = cp.acct_key
), n AS (
  SELECT cp.cid, e.eligible,
         (SELECT count(*) FROM c1 WHERE c1.cid = cp.cid) AS n1,
         (SELECT count(*) FROM c2 WHERE c2.cid = cp.cid) AS n2,
         (SELECT count(*) FROM c3 WHERE c3.cid = cp.cid) AS n3
  FROM cp JOIN elig e ON e.cid = cp.cid
), o AS (
  SELECT cid, CASE WHEN NOT eligible THEN 'no_card_activity'
                   WHEN n1 = 1 THEN 'pass1' WHEN n2 = 1 THEN 'pass2' WHEN n3 = 1 THEN 'pass3'
                   WHEN n3 >= 2 THEN 'ambiguous' ELSE 'unmatched' END AS outcome
  FROM n
), chosen AS (
  SELECT o.cid, o.outcome,
         coalesce(c1.dbc_key, c2.dbc_key, c3.dbc_key) AS dbc_key,
         coalesce(c1.mcc_cd, c2.mcc_cd, c3.mcc_cd) AS mcc_cd,
         coalesce(c1.dbc_id, c2.dbc_id, c3.dbc_id) AS dbc_id,
         coalesce(c1.chnl_cd, c2.chnl_cd, c3.chnl_cd) AS dbc_chnl_cd,
         coalesce(c1.trx_country_cd, c2.trx_country_cd, c3.trx_country_cd) AS trx_country_cd,
         coalesce(c1.trx_city_nm, c2.trx_city_nm, c3.trx_city_nm) AS trx_city_nm,
         coalesce(c1.addr, c2.addr, c3.addr) AS trx_address_nm,
         coalesce(c1.auth, c2.auth, c3.auth) AS trx_auth_type_cd,
         coalesce(c1.device, c2.device, c3.device) AS trx_device_cd
  FROM o
  LEFT JOIN c1 ON o.outcome = 'pass1' AND c1.cid = o.cid
  LEFT JOIN c2 ON o.outcome = 'pass2' AND c2.cid = o.cid
  LEFT JOIN c3 ON o.outcome = 'pass3' AND c3.cid = o.cid
)
SELECT crnt_acct_trx_key, due_dt, sys_cd, acct_key, bank_id, kir_branch_id, contract_id, acct_id,
       trx_num, frst_acct_id, frst_acct_key, main_acct_id, prd_key, prd_type_cd, prd_id, subprd_id,
       trx_ts, trx_dt, acc_dt, chnl_cd, trx_cd, acc_type_num, short_title, title, acct_cur_cd,
       cur_cd, value_dt, trx_cur_rt, trx_amt_pln, trx_amt_cur, bal_amt_pln, bal_amt_cur,
       sender_acct_key, sender_acct_id, sender_orig_acct_id, sender_nm_address, receiver_acct_key,
       receiver_acct_id, receiver_orig_acct_id, receiver_nm_address, tech_etl_pkg_cd,
       tech_insert_id, tech_insert_ts, tech_acc_dt,
       CAST(NULL AS BIGINT) AS dbc_key, CAST(NULL AS VARCHAR) AS mcc_cd,
       CAST(NULL AS VARCHAR) AS dbc_id, CAST(NULL AS VARCHAR) AS dbc_chnl_cd,
       CAST(NULL AS VARCHAR) AS trx_country_cd, CAST(NULL AS VARCHAR) AS trx_city_nm,
       CAST(NULL AS VARCHAR) AS trx_address_nm, CAST(NULL AS VARCHAR) AS trx_auth_type_cd,
       CAST(NULL AS VARCHAR) AS trx_device_cd, 'passthrough' AS outcome
FROM routed WHERE route = 'passthrough'
UNION ALL
SELECT cp.crnt_acct_trx_key, cp.due_dt, cp.sys_cd, cp.acct_key, cp.bank_id, cp.kir_branch_id,
       cp.contract_id, cp.acct_id, cp.trx_num, cp.frst_acct_id, cp.frst_acct_key, cp.main_acct_id,
       cp.prd_key, cp.prd_type_cd, cp.prd_id, cp.subprd_id, cp.trx_ts, cp.trx_dt, cp.acc_dt,
       cp.chnl_cd, cp.trx_cd, cp.acc_type_num, cp.short_title, cp.title, cp.acct_cur_cd, cp.cur_cd,
       cp.value_dt, cp.trx_cur_rt, cp.trx_amt_pln, cp.trx_amt_cur, cp.bal_amt_pln, cp.bal_amt_cur,
       cp.sender_acct_key, cp.sender_acct_id, cp.sender_orig_acct_id, cp.sender_nm_address,
       cp.receiver_acct_key, cp.receiver_acct_id, cp.receiver_orig_acct_id, cp.receiver_nm_address,
       cp.tech_etl_pkg_cd, cp.tech_insert_id, cp.tech_insert_ts, cp.tech_acc_dt,
       ch.dbc_key, ch.mcc_cd, ch.dbc_id, ch.dbc_chnl_cd, ch.trx_country_cd, ch.trx_city_nm,
       ch.trx_address_nm, ch.trx_auth_type_cd, ch.trx_device_cd, ch.outcome
FROM cp JOIN chosen ch ON ch.cid = cp.cid
