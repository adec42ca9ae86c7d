WITH p AS (SELECT * FROM card_trx WHERE due_dt = DATE '2021-10-31'),
r AS (SELECT trx_key, count(*) AS n_rows, min(tech_insert_ts) AS min_insert_ts,
             max(tech_insert_ts) AS max_insert_ts FROM p GROUP BY 1 HAVING count(*) >= 2),
v AS (SELECT trx_key, count(*) AS n_versions FROM (SELECT DISTINCT * FROM p) GROUP BY 1)
SELECT r.trx_key, r.n_rows, v.n_versions, r.min_insert_ts, r.max_insert_ts
FROM r JOIN v ON v.trx_key IS NOT DISTINCT FROM r.trx_key
