-- Row counts and control totals of a freshly loaded warehouse.
WITH sale AS (
    SELECT d.ord_id,
           round(greatest(d.qty, 0)::DECIMAL(28,4) * greatest(d.unit_price, 0)
                 - greatest(d.discount, 0), 2) AS amount
    FROM ord_dtl d
    JOIN ord_hdr h ON h.ord_id = d.ord_id
    JOIN product p ON p.prd_id = d.prd_id
    JOIN shop s ON s.shop_id = p.shop_id
),
bounds AS (
    SELECT least(min(order_date), (SELECT min(start_date) FROM campaign))::DATE AS first_day,
           greatest(max(order_date), (SELECT max(end_date) FROM campaign))::DATE AS last_day
    FROM ord_hdr
    HAVING count(*) > 0
),
days AS (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS d FROM bounds)
SELECT 'dw_fact_order_line' AS table_name, count(*) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(22,2) AS control_total
FROM sale
UNION ALL
SELECT 'dw_fact_order', count(*), coalesce(sum(greatest(total_amount, 0)), 0)::DECIMAL(22,2)
FROM ord_hdr
UNION ALL SELECT 'stg_shop', count(*), NULL FROM shop
UNION ALL SELECT 'stg_product', count(*), NULL FROM product
UNION ALL SELECT 'stg_orders', count(*), NULL FROM ord_hdr
UNION ALL SELECT 'stg_ord_dtl', count(*), NULL FROM ord_dtl
UNION ALL SELECT 'stg_campaign', count(*), NULL FROM campaign
UNION ALL SELECT 'stg_cmp_prd', count(*), NULL FROM cmp_prd
UNION ALL SELECT 'dw_dim_category', count(*), NULL FROM lookup_code WHERE kind = 'category'
UNION ALL SELECT 'dw_dim_prd_type', count(*), NULL FROM lookup_code WHERE kind = 'prd_type'
UNION ALL SELECT 'dw_dim_pay_stat', count(*), NULL FROM lookup_code WHERE kind = 'pay_stat'
UNION ALL SELECT 'dw_dim_shp_stat', count(*), NULL FROM lookup_code WHERE kind = 'shp_stat'
UNION ALL SELECT 'dw_dim_date', count(*), NULL FROM days
UNION ALL SELECT 'dw_dim_shop', count(*), NULL FROM shop
UNION ALL SELECT 'dw_dim_product', count(*), NULL FROM product
UNION ALL SELECT 'dw_dim_campaign', count(*), NULL FROM campaign
UNION ALL SELECT 'dw_bridge_campaign_product', count(*), NULL FROM cmp_prd
