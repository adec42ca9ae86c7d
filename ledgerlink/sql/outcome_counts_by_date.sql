WITH p AS (SELECT * FROM acct_postings),
cls AS (
  SELECT p.crnt_acct_trx_key, p.due_dt, CASE
      WHEN ty.cat_data_prep_cd = 'MCC' THEN 'card'
      WHEN ty.cat_data_prep_cd = 'PTH' AND pr.prd_lvl4_cd = 'TECH' THEN 'technical'
      WHEN ty.cat_data_prep_cd IS NOT NULL AND ty.cat_data_prep_cd NOT IN ('MCC', 'PTH') THEN 'passthrough'
      WHEN ty.cat_data_prep_cd = 'PTH' AND pr.prd_lvl4_cd IS NOT NULL THEN 'passthrough'
      ELSE 'unclassified' END AS route
  FROM p
  LEFT JOIN product_hierarchy pr ON p.prd_key = pr.prd_key AND p.sys_cd = pr.sys_cd
       AND pr.start_dt <= p.due_dt AND pr.end_dt >= p.due_dt
  LEFT JOIN trx_type_dict ty ON p.trx_cd = ty.trx_cd AND p.sys_cd = ty.sys_cd
       AND ty.start_dt <= p.due_dt AND ty.end_dt >= p.due_dt
), r AS (
  SELECT due_dt, outcome FROM {{reconcile_backfill}}
  UNION ALL
  SELECT due_dt, route FROM cls WHERE route IN ('technical', 'unclassified')
), grid AS (
  SELECT d.due_dt, o.outcome FROM (SELECT DISTINCT due_dt FROM r) d,
    (VALUES ('passthrough'), ('technical'), ('unclassified'), ('no_card_activity'), ('pass1'), ('pass2'),
            ('pass3'), ('ambiguous'), ('unmatched')) o(outcome)
)
SELECT g.due_dt, g.outcome, count(r.outcome) AS n_rows
FROM grid g LEFT JOIN r ON r.due_dt = g.due_dt AND r.outcome = g.outcome
GROUP BY g.due_dt, g.outcome
