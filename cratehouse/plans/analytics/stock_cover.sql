-- Days that each product's stock lasts at the last quarter's rate of sale.
WITH sale AS (
    SELECT d.prd_id, greatest(d.qty, 0) AS qty, h.order_date::DATE AS order_day
    FROM ord_dtl d
    JOIN ord_hdr h ON h.ord_id = d.ord_id
    JOIN product p ON p.prd_id = d.prd_id
    JOIN shop s ON s.shop_id = p.shop_id
    WHERE h.order_date::DATE <= DATE '2026-06-30'
),
sold AS (
    SELECT prd_id, sum(qty) FILTER (order_day >= DATE '2026-04-01') AS qty,
           max(order_day) AS last_sold
    FROM sale GROUP BY prd_id
)
SELECT prd_id, greatest(stock, 0) AS stock, coalesce(qty, 0)::DECIMAL(28,4) AS qty_sold,
       greatest(stock, 0)::DOUBLE * 91 / nullif(qty, 0) AS days_of_cover, last_sold
FROM product LEFT JOIN sold USING (prd_id)
