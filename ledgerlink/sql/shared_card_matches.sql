WITH l AS (SELECT * FROM {{reconcile}} WHERE outcome IN ('pass1', 'pass2', 'pass3')),
ag AS ({{amount_groups}}),
g AS (
  SELECT l.crnt_acct_trx_key, l.outcome, l.acct_key,
         CASE WHEN l.outcome = 'pass3' THEN (SELECT max(trx_dt) FROM ag WHERE ag.acct_key = l.acct_key)
              ELSE l.value_dt END AS trx_dt,
         l.mcc_cd, l.dbc_key, l.dbc_id, l.trx_country_cd, l.trx_city_nm, l.dbc_chnl_cd AS chnl_cd
  FROM l
)
SELECT acct_key, trx_dt, mcc_cd, dbc_key, dbc_id, trx_country_cd, trx_city_nm, chnl_cd,
       count(DISTINCT crnt_acct_trx_key) AS n_keys,
       count(DISTINCT crnt_acct_trx_key) FILTER (WHERE outcome = 'pass3') AS n_pass3,
       min(crnt_acct_trx_key) AS min_key
FROM g GROUP BY acct_key, trx_dt, mcc_cd, dbc_key, dbc_id, trx_country_cd, trx_city_nm, chnl_cd
HAVING count(DISTINCT crnt_acct_trx_key) >= 2
