-- The line fact once every header and line has arrived.
SELECT d.ord_id, d.seq, strftime(h.order_date, '%Y%m%d')::INT AS order_date_key, h.usr_id,
       p.shop_id, d.prd_id,
       round(greatest(d.qty, 0)::DECIMAL(28,4) * greatest(d.unit_price, 0)
             - greatest(d.discount, 0), 2)::DECIMAL(12,2) AS line_amount
FROM ord_dtl d
JOIN ord_hdr h ON h.ord_id = d.ord_id
JOIN product p ON p.prd_id = d.prd_id
JOIN shop s ON s.shop_id = p.shop_id
