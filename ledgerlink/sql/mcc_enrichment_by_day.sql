SELECT due_dt, count(*) AS n_card,
       count(*) FILTER (WHERE outcome = 'pass1') AS n_pass1,
       count(*) FILTER (WHERE outcome = 'pass2') AS n_pass2,
       count(*) FILTER (WHERE outcome = 'pass3') AS n_pass3,
       CAST(count(*) FILTER (WHERE outcome IN ('pass1', 'pass2', 'pass3')) AS DOUBLE) / count(*) AS match_rate
FROM {{reconcile_backfill}}
WHERE outcome IN ('pass1', 'pass2', 'pass3', 'ambiguous', 'unmatched', 'no_card_activity')
GROUP BY due_dt
