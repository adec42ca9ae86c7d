WITH i AS (SELECT crnt_acct_trx_key, count(*) AS n FROM acct_postings
           WHERE due_dt = DATE '2021-10-31' AND crnt_acct_trx_key IS NOT NULL GROUP BY 1),
r AS (SELECT crnt_acct_trx_key, count(*) AS n FROM {{classified_rows}} GROUP BY 1),
l AS (SELECT crnt_acct_trx_key, count(*) AS n FROM {{reconcile}} GROUP BY 1),
d AS (SELECT crnt_acct_trx_key, count(*) AS n FROM {{dropped_postings}} GROUP BY 1)
SELECT i.crnt_acct_trx_key, i.n AS n_input, coalesce(r.n, 0) AS n_routed, coalesce(l.n, 0) AS n_ledger,
       coalesce(d.n, 0) AS n_dropped,
       coalesce(l.n, 0) + coalesce(d.n, 0) = coalesce(r.n, 0) AND coalesce(r.n, 0) >= i.n AS ok
FROM i LEFT JOIN r USING (crnt_acct_trx_key) LEFT JOIN l USING (crnt_acct_trx_key)
LEFT JOIN d USING (crnt_acct_trx_key)
