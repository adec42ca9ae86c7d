WITH p AS (SELECT due_dt, count(*) AS n_posting_rows, count(DISTINCT crnt_acct_trx_key) AS n_posting_keys,
                  sum(abs(trx_amt_pln)) AS posting_abs_amount FROM acct_postings GROUP BY due_dt),
c AS (SELECT due_dt, count(*) AS n_card_rows, count(DISTINCT trx_key) AS n_card_keys,
             sum(abs(trx_stlmt_amt_pln)) AS card_abs_amount FROM card_trx GROUP BY due_dt)
SELECT coalesce(p.due_dt, c.due_dt) AS due_dt, coalesce(n_posting_rows, 0) AS n_posting_rows,
       coalesce(n_posting_keys, 0) AS n_posting_keys, posting_abs_amount,
       coalesce(n_card_rows, 0) AS n_card_rows, coalesce(n_card_keys, 0) AS n_card_keys, card_abs_amount
FROM p FULL OUTER JOIN c ON p.due_dt = c.due_dt
