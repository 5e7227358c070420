-- Offered lines with their product's catalogue price.
SELECT DISTINCT e.entry_id, e.ord_id, e.prd_id, e.qty, p.price AS unit_price,
       CASE WHEN p.prd_id IS NULL THEN 'unknown_product' ELSE 'priced' END AS status
FROM ord_dtl_entry e
LEFT JOIN product p ON p.prd_id = e.prd_id
