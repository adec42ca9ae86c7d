WITH versions AS (
    SELECT 'product_hierarchy' AS dim, CAST(prd_key AS VARCHAR) AS code, sys_cd, prd_lvl4_cd AS value,
           start_dt, coalesce(end_dt, DATE '9999-12-31') AS end_dt FROM product_hierarchy
    UNION ALL
    SELECT 'trx_type_dict', trx_cd, sys_cd, cat_data_prep_cd, start_dt, coalesce(end_dt, DATE '9999-12-31') FROM trx_type_dict),
valid AS (SELECT * FROM versions WHERE start_dt <= end_dt),
-- The value can only change on the first day of a version or on the day after its last.
changes AS (
    SELECT dim, code, sys_cd, start_dt AS day FROM valid
    UNION SELECT dim, code, sys_cd, CAST(end_dt + INTERVAL 1 DAY AS DATE) FROM valid),
daily AS (
    SELECT c.*, (SELECT struct_pack(value := v.value) FROM valid v
                 WHERE v.dim = c.dim AND v.code IS NOT DISTINCT FROM c.code AND v.sys_cd IS NOT DISTINCT FROM c.sys_cd
                   AND c.day BETWEEN v.start_dt AND v.end_dt
                 ORDER BY v.start_dt DESC, v.end_dt, v.value DESC NULLS LAST LIMIT 1) AS held
    FROM changes c),
turns AS (
    SELECT *, lag(held) OVER (PARTITION BY dim, code, sys_cd ORDER BY day) AS before FROM daily),
starts AS (
    SELECT *, lead(day) OVER (PARTITION BY dim, code, sys_cd ORDER BY day) AS next FROM turns WHERE held IS DISTINCT FROM before)
SELECT dim, code, sys_cd, held.value AS value, day AS start_dt, CAST(next - INTERVAL 1 DAY AS DATE) AS end_dt
FROM starts WHERE held IS NOT NULL
