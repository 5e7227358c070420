-- Receipt lines with customer, shop and product, as stored.
SELECT ord_id AS receipt_no, order_date, buyer.name AS customer, shop_name AS shop,
       product.name AS product, qty, unit_price,
       (qty::DECIMAL(28,4) * unit_price)::DECIMAL(29,6) AS total
FROM ord_dtl
JOIN product USING (prd_id)
JOIN shop USING (shop_id)
JOIN ord_hdr USING (ord_id)
JOIN app_user buyer ON buyer.usr_id = ord_hdr.usr_id
ORDER BY ord_id, seq
