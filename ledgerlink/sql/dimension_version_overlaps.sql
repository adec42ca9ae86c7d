SELECT 'product_hierarchy' AS dim, CAST(prd_key AS VARCHAR) AS code, sys_cd, count(*) AS n_versions,
       count(DISTINCT prd_lvl4_cd) + max(CASE WHEN prd_lvl4_cd IS NULL THEN 1 ELSE 0 END) AS n_values
FROM product_hierarchy WHERE start_dt <= DATE '2021-10-31' AND end_dt >= DATE '2021-10-31'
GROUP BY prd_key, sys_cd HAVING count(*) >= 2
UNION ALL
SELECT 'trx_type_dict', trx_cd, sys_cd, count(*),
       count(DISTINCT cat_data_prep_cd) + max(CASE WHEN cat_data_prep_cd IS NULL THEN 1 ELSE 0 END)
FROM trx_type_dict WHERE start_dt <= DATE '2021-10-31' AND end_dt >= DATE '2021-10-31'
GROUP BY trx_cd, sys_cd HAVING count(*) >= 2
