-- The four lookup dimensions, one below the other.
SELECT 'dw_dim_' || kind AS table_name, code_id, name,
       CASE WHEN kind = 'prd_type' THEN cat_id END AS cat_id,
       created_at, updated_at, created_by, updated_by
FROM lookup_code
WHERE kind IN ('category', 'prd_type', 'pay_stat', 'shp_stat')
