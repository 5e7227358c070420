-- Ids that point at no row.
WITH pointer(table_name, column_name, parent, id) AS (
    SELECT 'app_user', 'usr_type_id', 'usr_type', usr_type_id FROM app_user
    UNION ALL SELECT 'lookup_code', 'cat_id', 'category', cat_id FROM lookup_code
              WHERE kind = 'prd_type'
    UNION ALL SELECT 'shop', 'usr_id', 'app_user', usr_id FROM shop
    UNION ALL SELECT 'product', 'cat_id', 'category', cat_id FROM product
    UNION ALL SELECT 'product', 'prd_type_id', 'prd_type', prd_type_id FROM product
    UNION ALL SELECT 'product', 'shop_id', 'shop', shop_id FROM product
    UNION ALL SELECT 'ord_hdr', 'usr_id', 'app_user', usr_id FROM ord_hdr
    UNION ALL SELECT 'ord_hdr', 'pay_stat_id', 'pay_stat', pay_stat_id FROM ord_hdr
    UNION ALL SELECT 'ord_dtl', 'ord_id', 'ord_hdr', ord_id FROM ord_dtl
    UNION ALL SELECT 'ord_dtl', 'prd_id', 'product', prd_id FROM ord_dtl
    UNION ALL SELECT 'ord_dtl', 'shp_stat_id', 'shp_stat', shp_stat_id FROM ord_dtl
    UNION ALL SELECT 'campaign', 'period_id', 'period', period_id FROM campaign
    UNION ALL SELECT 'cmp_prd', 'cmp_id', 'campaign', cmp_id FROM cmp_prd
    UNION ALL SELECT 'cmp_prd', 'prd_id', 'product', prd_id FROM cmp_prd
),
known(parent, id) AS (
    SELECT kind, code_id FROM lookup_code
    UNION ALL SELECT 'app_user', usr_id FROM app_user
    UNION ALL SELECT 'shop', shop_id FROM shop
    UNION ALL SELECT 'product', prd_id FROM product
    UNION ALL SELECT 'ord_hdr', ord_id FROM ord_hdr
    UNION ALL SELECT 'campaign', cmp_id FROM campaign
)
SELECT table_name, column_name, id AS missing_id, count(*) AS row_count
FROM pointer ANTI JOIN known USING (parent, id)
WHERE id IS NOT NULL
GROUP BY ALL
