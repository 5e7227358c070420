-- Products filed under another category than their type's.
WITH sale AS (
    SELECT d.prd_id,
           round(greatest(d.qty, 0)::DECIMAL(28,4) * greatest(d.unit_price, 0)
                 - greatest(d.discount, 0), 2) AS amount
    FROM ord_dtl d
    JOIN ord_hdr h ON h.ord_id = d.ord_id
    JOIN product p ON p.prd_id = d.prd_id
    JOIN shop s ON s.shop_id = p.shop_id
)
SELECT p.prd_id, p.cat_id, p.prd_type_id, t.cat_id AS type_cat_id, count(amount) AS line_count,
       coalesce(sum(amount), 0)::DECIMAL(22,2) AS amount
FROM product p
JOIN lookup_code t ON t.kind = 'prd_type' AND t.code_id = p.prd_type_id AND t.cat_id <> p.cat_id
LEFT JOIN sale ON sale.prd_id = p.prd_id
GROUP BY ALL
