WITH p AS (SELECT acct_key, value_dt, count(*) AS n_postings
           FROM {{classified_rows}} WHERE route = 'card' GROUP BY acct_key, value_dt)
SELECT p.acct_key, p.value_dt, p.n_postings,
       (SELECT count(*) FROM card_trx c WHERE c.due_dt = DATE '2021-10-31'
          AND c.acct_key = p.acct_key AND c.trx_dt = p.value_dt) AS n_card_rows
FROM p
