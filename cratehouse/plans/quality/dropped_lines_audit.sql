-- Lines that never reach the line fact.
SELECT d.ord_id, d.seq, d.prd_id,
       CASE WHEN h.ord_id IS NULL THEN 'no_order'
            WHEN p.prd_id IS NULL THEN 'no_product'
            ELSE 'no_shop' END AS reason,
       round(greatest(d.qty, 0)::DECIMAL(28,4) * greatest(d.unit_price, 0)
             - greatest(d.discount, 0), 2)::DECIMAL(22,2) AS amount
FROM ord_dtl d
LEFT JOIN ord_hdr h ON h.ord_id = d.ord_id
LEFT JOIN product p ON p.prd_id = d.prd_id
LEFT JOIN shop s ON s.shop_id = p.shop_id
WHERE h.ord_id IS NULL OR s.shop_id IS NULL
