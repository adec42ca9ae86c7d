-- Every posting row of 2021-10-31 with the category and product level of each
-- dictionary version valid that day, the version start dates, and its route.
WITH p AS (SELECT * FROM acct_postings WHERE due_dt = DATE '2021-10-31'),
ty AS (SELECT * FROM trx_type_dict WHERE start_dt <= DATE '2021-10-31' AND end_dt >= DATE '2021-10-31'),
pr AS (SELECT * FROM product_hierarchy WHERE start_dt <= DATE '2021-10-31' AND end_dt >= DATE '2021-10-31')
SELECT p.*, ty.cat_data_prep_cd, pr.prd_lvl4_cd, ty.start_dt AS type_start_dt,
       pr.start_dt AS product_start_dt,
       CASE WHEN ty.cat_data_prep_cd = 'MCC' THEN 'card'
            WHEN ty.cat_data_prep_cd = 'PTH' AND pr.prd_lvl4_cd = 'TECH' THEN 'technical'
            WHEN ty.cat_data_prep_cd IS NOT NULL AND ty.cat_data_prep_cd NOT IN ('MCC', 'PTH') THEN 'passthrough'
            WHEN ty.cat_data_prep_cd = 'PTH' AND pr.prd_lvl4_cd IS NOT NULL THEN 'passthrough'
            ELSE 'unclassified' END AS route
FROM p
LEFT JOIN pr ON p.prd_key = pr.prd_key AND p.sys_cd = pr.sys_cd
LEFT JOIN ty ON p.trx_cd = ty.trx_cd AND p.sys_cd = ty.sys_cd
