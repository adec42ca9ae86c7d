SELECT acct_key, mcc_cd, count(*) AS n_postings, sum(-trx_amt_pln) AS spend,
       min(value_dt) AS first_value_dt, max(value_dt) AS last_value_dt
FROM {{reconcile_backfill}} WHERE outcome IN ('pass1', 'pass2', 'pass3')
GROUP BY acct_key, mcc_cd
