SELECT p.crnt_acct_trx_key, p.acct_key, p.value_dt,
       EXISTS (SELECT 1 FROM card_trx c WHERE c.due_dt = DATE '2021-10-31'
               AND c.acct_key = p.acct_key AND c.trx_dt = p.value_dt) AS eligible
FROM {{classified_rows}} p WHERE p.route = 'card'
