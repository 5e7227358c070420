-- Sales by payment and shipping status.
WITH sale AS (
    SELECT d.ord_id, h.order_date, h.pay_stat_id, d.shp_stat_id,
           round(greatest(d.qty, 0)::DECIMAL(28,4) * greatest(d.unit_price, 0)
                 - greatest(d.discount, 0), 2) AS amount
    FROM ord_dtl d
    JOIN ord_hdr h ON h.ord_id = d.ord_id
    JOIN product p ON p.prd_id = d.prd_id
    JOIN shop s ON s.shop_id = p.shop_id
)
SELECT pay_stat_id, pay.name AS pay_stat_name, shp_stat_id, shp.name AS shp_stat_name,
       count(*) AS line_count, count(DISTINCT ord_id) AS order_count,
       sum(amount)::DECIMAL(22,2) AS amount, min(order_date) AS oldest_order_date
FROM sale
LEFT JOIN lookup_code pay ON pay.kind = 'pay_stat' AND pay.code_id = pay_stat_id
LEFT JOIN lookup_code shp ON shp.kind = 'shp_stat' AND shp.code_id = shp_stat_id
GROUP BY ALL
