SELECT crnt_acct_trx_key, acct_key, value_dt, n1 AS n_pass1, n2 AS n_pass2, n3 AS n_pass3
FROM {{card_candidates}} WHERE eligible
