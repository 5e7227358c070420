-- Products ranked by sales and classed by cumulative share.
WITH sale AS (
    SELECT d.prd_id,
           round(greatest(d.qty, 0)::DECIMAL(28,4) * greatest(d.unit_price, 0)
                 - greatest(d.discount, 0), 2) AS amount
    FROM ord_dtl d
    JOIN ord_hdr h ON h.ord_id = d.ord_id
    JOIN product p ON p.prd_id = d.prd_id
    JOIN shop s ON s.shop_id = p.shop_id
),
total AS (
    SELECT prd_id, sum(amount)::DECIMAL(22,2) AS amount
    FROM sale GROUP BY prd_id HAVING sum(amount) > 0
),
ranked AS (
    SELECT prd_id, amount, row_number() OVER best_first AS sales_rank,
           (sum(amount) OVER best_first)::DECIMAL(22,2) AS running_amount
    FROM total
    WINDOW best_first AS (ORDER BY amount DESC, prd_id)
)
SELECT *,
       CASE WHEN (running_amount - amount) * 100 < 80 * sum(amount) OVER () THEN 'A'
            WHEN (running_amount - amount) * 100 < 95 * sum(amount) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
