-- Fact lines per order day before and after the last week is caught up.
WITH sale AS (
    SELECT strftime(h.order_date, '%Y%m%d')::INT AS order_date_key,
           greatest(d.created_at, h.created_at) AS complete_at,
           round(greatest(d.qty, 0)::DECIMAL(28,4) * greatest(d.unit_price, 0)
                 - greatest(d.discount, 0), 2) AS amount
    FROM ord_dtl d
    JOIN ord_hdr h ON h.ord_id = d.ord_id
    JOIN product p ON p.prd_id = d.prd_id
    JOIN shop s ON s.shop_id = p.shop_id
)
SELECT order_date_key, count(*) FILTER (complete_at < TIMESTAMP '2026-06-24') AS lines_before,
       count(*) AS line_count, sum(amount)::DECIMAL(22,2) AS amount
FROM sale
GROUP BY order_date_key
