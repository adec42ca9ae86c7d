WITH k AS (
  SELECT crnt_acct_trx_key, sum(n1) AS p1, sum(n2) AS p2, sum(n3) AS p3
  FROM {{card_candidates}} WHERE eligible AND crnt_acct_trx_key IS NOT NULL
  GROUP BY crnt_acct_trx_key
), l AS (
  SELECT crnt_acct_trx_key, 1 AS pass, p1 AS n_pairs FROM k
  UNION ALL SELECT crnt_acct_trx_key, 2, p2 FROM k
  UNION ALL SELECT crnt_acct_trx_key, 3, p3 FROM k
)
SELECT crnt_acct_trx_key, pass, n_pairs,
       CASE WHEN n_pairs = 1 THEN 'matched' WHEN n_pairs > 1 THEN 'ambiguous' ELSE 'missed' END AS status
FROM l
