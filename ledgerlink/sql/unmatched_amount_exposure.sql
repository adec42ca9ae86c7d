SELECT due_dt, outcome, count(*) AS n_rows, sum(abs(trx_amt_pln)) AS abs_amount,
       max(abs(trx_amt_pln)) AS max_abs_amount
FROM {{reconcile_backfill}} WHERE outcome IN ('ambiguous', 'unmatched', 'no_card_activity')
GROUP BY due_dt, outcome
