SELECT crnt_acct_trx_key, trx_cd, sys_cd, prd_key,
       CASE WHEN route = 'technical' THEN 'technical'
            WHEN type_start_dt IS NULL THEN 'no_type'
            WHEN cat_data_prep_cd IS NULL THEN 'null_category'
            ELSE 'pth_without_level' END AS reason
FROM {{classified_rows}} WHERE route IN ('technical', 'unclassified')
