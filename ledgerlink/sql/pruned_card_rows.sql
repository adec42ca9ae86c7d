-- Card rows of the run date on an account and day of some card-payment posting.
SELECT c.* FROM {{card_rows_d}} c
WHERE EXISTS (SELECT 1 FROM {{classified_rows}} p
              WHERE p.route = 'card' AND p.acct_key = c.acct_key AND p.value_dt = c.trx_dt)
