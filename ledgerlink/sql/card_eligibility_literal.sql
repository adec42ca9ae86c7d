SELECT crnt_acct_trx_key, acct_key, trx_dt, value_dt,
       acct_key IS NOT NULL AND trx_dt IS NOT NULL AS eligible
FROM {{classified_rows}} WHERE route = 'card'
