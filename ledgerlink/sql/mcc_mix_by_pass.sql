WITH g AS (SELECT outcome, mcc_cd, count(*) AS n_rows FROM {{reconcile}}
           WHERE outcome IN ('pass1', 'pass2', 'pass3') GROUP BY outcome, mcc_cd)
SELECT outcome, mcc_cd, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY outcome) AS share FROM g
