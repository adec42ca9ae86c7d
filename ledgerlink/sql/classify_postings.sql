SELECT crnt_acct_trx_key, acct_key, sys_cd, trx_cd, prd_key, cat_data_prep_cd, prd_lvl4_cd, route
FROM {{classified_rows}}
