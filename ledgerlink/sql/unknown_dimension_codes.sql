WITH p AS (SELECT * FROM acct_postings WHERE due_dt = DATE '2021-10-31')
SELECT 'trx_type_dict' AS dim, trx_cd AS code, sys_cd, count(*) AS n_rows FROM p
WHERE NOT EXISTS (SELECT 1 FROM trx_type_dict t WHERE t.trx_cd = p.trx_cd AND t.sys_cd = p.sys_cd
                  AND t.start_dt <= DATE '2021-10-31' AND t.end_dt >= DATE '2021-10-31')
GROUP BY trx_cd, sys_cd
UNION ALL
SELECT 'product_hierarchy', CAST(prd_key AS VARCHAR), sys_cd, count(*) FROM p
WHERE NOT EXISTS (SELECT 1 FROM product_hierarchy d WHERE d.prd_key = p.prd_key AND d.sys_cd = p.sys_cd
                  AND d.start_dt <= DATE '2021-10-31' AND d.end_dt >= DATE '2021-10-31')
GROUP BY prd_key, sys_cd
