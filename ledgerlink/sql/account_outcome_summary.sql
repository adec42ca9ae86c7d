SELECT acct_key, outcome, count(*) AS n_rows, count(DISTINCT crnt_acct_trx_key) AS n_keys,
       sum(abs(trx_amt_pln)) AS abs_amount
FROM {{reconcile}} GROUP BY acct_key, outcome
