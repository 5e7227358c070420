-- The ten best-selling products of each category and month.
WITH sale AS (
    SELECT d.prd_id, p.cat_id, date_trunc('month', h.order_date)::DATE AS month_start,
           round(greatest(d.qty, 0)::DECIMAL(28,4) * greatest(d.unit_price, 0)
                 - greatest(d.discount, 0), 2) AS amount
    FROM ord_dtl d
    JOIN ord_hdr h ON h.ord_id = d.ord_id
    JOIN product p ON p.prd_id = d.prd_id
    JOIN shop s ON s.shop_id = p.shop_id
    WHERE h.order_date IS NOT NULL
)
SELECT month_start, cat_id,
       (row_number() OVER (PARTITION BY month_start, cat_id ORDER BY sum(amount) DESC, prd_id))
           ::INT AS sales_rank,
       prd_id, count(*) AS line_count, sum(amount)::DECIMAL(22,2) AS amount
FROM sale
GROUP BY month_start, cat_id, prd_id
QUALIFY sales_rank <= 10
