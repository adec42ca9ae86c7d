WITH a AS (SELECT DISTINCT crnt_acct_trx_key, outcome, dbc_key FROM {{reconcile}}),
b AS (SELECT DISTINCT crnt_acct_trx_key, outcome, dbc_key FROM {{reconcile_like_mode}})
SELECT crnt_acct_trx_key, 'default' AS side, outcome, dbc_key FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT crnt_acct_trx_key, 'like' AS side, outcome, dbc_key FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
