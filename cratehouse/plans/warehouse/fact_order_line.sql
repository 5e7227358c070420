-- The line fact of a first load, with the source ids of shop and product.
WITH keyed_product AS (SELECT *, row_number() OVER (ORDER BY prd_id) AS prd_key FROM product),
keyed_shop AS (SELECT *, row_number() OVER (ORDER BY shop_id) AS shop_key FROM shop)
SELECT d.ord_id, d.seq, h.order_date, strftime(h.order_date, '%Y%m%d')::INT AS order_date_key,
       h.usr_id, s.shop_key, p.prd_key, d.shp_stat_id, greatest(d.qty, 0) AS qty,
       greatest(d.unit_price, 0)::DECIMAL(12,2) AS unit_price,
       greatest(d.discount, 0)::DECIMAL(12,2) AS discount,
       round(greatest(d.qty, 0)::DECIMAL(28,4) * greatest(d.unit_price, 0)
             - greatest(d.discount, 0), 2)::DECIMAL(12,2) AS line_amount,
       d.rating, nullif(trim(d.comment_text, ' '), '') AS comment_text, s.shop_id, p.prd_id
FROM ord_dtl d
JOIN ord_hdr h ON h.ord_id = d.ord_id
JOIN keyed_product p ON p.prd_id = d.prd_id
JOIN keyed_shop s ON s.shop_id = p.shop_id
