SELECT l.crnt_acct_trx_key, l.acct_key, l.value_dt, min(c.due_dt) AS first_card_due_dt,
       max(c.due_dt) AS last_card_due_dt, count(*) AS n_card_rows
FROM (SELECT *, row_number() OVER () AS lid FROM {{reconcile}} WHERE outcome = 'no_card_activity') l
JOIN card_trx c ON c.acct_key = l.acct_key AND c.trx_dt = l.value_dt AND c.due_dt <> DATE '2021-10-31'
GROUP BY l.lid, l.crnt_acct_trx_key, l.acct_key, l.value_dt
