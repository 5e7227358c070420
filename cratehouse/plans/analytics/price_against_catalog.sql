-- The prices each product sold at, against its catalogue price.
WITH sale AS (
    SELECT d.prd_id, d.qty::DECIMAL(24,4) AS qty, d.unit_price::DECIMAL(12,2) AS paid,
           greatest(p.price, 0)::DECIMAL(12,2) AS list_price
    FROM ord_dtl d
    JOIN ord_hdr h ON h.ord_id = d.ord_id
    JOIN product p ON p.prd_id = d.prd_id
    JOIN shop s ON s.shop_id = p.shop_id
    WHERE d.qty > 0 AND d.unit_price > 0
)
SELECT prd_id, list_price, count(*) AS line_count,
       count(*) FILTER (paid < list_price) AS lines_below,
       count(*) FILTER (paid > list_price) AS lines_above,
       min(paid) AS min_price, max(paid) AS max_price, sum(qty * paid) / sum(qty) AS mean_price
FROM sale
GROUP BY prd_id, list_price
