WITH p AS (
  SELECT DISTINCT crnt_acct_trx_key AS k, acct_key, value_dt, abs(trx_amt_pln) AS amount FROM acct_postings
  WHERE crnt_acct_trx_key IN (SELECT crnt_acct_trx_key FROM reviewed_links)),
c AS (SELECT DISTINCT trx_key, acct_key, trx_dt, abs(coalesce(trx_stlmt_amt_pln, trx_src_amt_pln, 0)) AS amount FROM card_trx),
rules AS (SELECT d::INT AS day_slack, t::DECIMAL(5,4) AS amount_tolerance FROM unnest([0, 1, 2, 3]) a(d), unnest(['0', '0.01', '0.02', '0.05']) b(t)),
candidates AS (
  SELECT DISTINCT day_slack, amount_tolerance, k, trx_key FROM rules, p JOIN c USING (acct_key)
  WHERE abs(value_dt - trx_dt) <= day_slack AND abs(p.amount - c.amount) <= amount_tolerance * p.amount),
per_posting AS (
  SELECT day_slack, amount_tolerance, k, count(trx_key) AS n, any_value(trx_key) AS trx_key
  FROM rules CROSS JOIN (SELECT DISTINCT k FROM p) LEFT JOIN candidates USING (day_slack, amount_tolerance, k) GROUP BY ALL),
counts AS (
  SELECT day_slack, amount_tolerance, count(*) FILTER (n = 0) AS n_missed, count(*) FILTER (n = 1) AS n_single, count(*) FILTER (n > 1) AS n_tied,
    count(*) FILTER (n = 1 AND (k, trx_key) IN (SELECT (crnt_acct_trx_key, trx_key) FROM reviewed_links WHERE trx_key IS NOT NULL)) AS n_right
  FROM per_posting GROUP BY ALL)
SELECT *, n_right / nullif(n_single, 0) AS "precision",
  n_right / nullif((SELECT count(DISTINCT crnt_acct_trx_key) FROM reviewed_links WHERE trx_key IS NOT NULL AND crnt_acct_trx_key IN (SELECT k FROM p)), 0) AS recall
FROM counts
