-- The newest 50,000 sale lines, from 90 days before the closing day on.
WITH keyed_product AS (SELECT *, row_number() OVER (ORDER BY prd_id) AS prd_key FROM product),
keyed_shop AS (SELECT *, row_number() OVER (ORDER BY shop_id) AS shop_key FROM shop)
SELECT d.ord_id, d.seq, strftime(h.order_date, '%Y-%m-%dT%H:%M:%S.%gZ') AS order_date,
       h.order_date::DATE AS order_day, h.usr_id, d.shp_stat_id, shp.name AS shp_stat_name,
       greatest(d.qty, 0) AS qty, greatest(d.unit_price, 0)::DECIMAL(12,2) AS unit_price,
       (greatest(d.qty, 0)::DECIMAL(28,4) * greatest(d.unit_price, 0))::DECIMAL(31,6)
           AS gross_line_amount,
       greatest(d.discount, 0)::DECIMAL(12,2) AS line_discount,
       (gross_line_amount - line_discount)::DECIMAL(32,6) AS net_line_amount,
       round(net_line_amount, 2)::DECIMAL(12,2) AS line_amount, d.rating,
       nullif(trim(d.comment_text, ' '), '') AS comment_text, s.shop_key, s.shop_id,
       upper(replace(nullif(trim(s.shop_name, ' '), ''), 'ß', 'SS')) AS shop_name,
       coalesce(s.rating_avg, 0)::DECIMAL(5,2) AS rating_avg, p.prd_key, p.prd_id,
       upper(replace(nullif(trim(p.name, ' '), ''), 'ß', 'SS')) AS prd_name,
       nullif(trim(p.description, ' '), '') AS description, p.cat_id, cat.name AS cat_name,
       p.prd_type_id, typ.name AS prd_type_name, greatest(p.price, 0)::DECIMAL(12,2) AS list_price,
       greatest(p.discount, 0)::DECIMAL(12,2) AS prd_discount, h.pay_stat_id,
       pay.name AS pay_stat_name, greatest(h.total_amount, 0)::DECIMAL(12,2) AS total_amount,
       greatest(h.total_discount, 0)::DECIMAL(12,2) AS total_discount
FROM ord_dtl d
JOIN ord_hdr h ON h.ord_id = d.ord_id
JOIN keyed_product p ON p.prd_id = d.prd_id
JOIN keyed_shop s ON s.shop_id = p.shop_id
LEFT JOIN lookup_code cat ON cat.kind = 'category' AND cat.code_id = p.cat_id
LEFT JOIN lookup_code typ ON typ.kind = 'prd_type' AND typ.code_id = p.prd_type_id
LEFT JOIN lookup_code pay ON pay.kind = 'pay_stat' AND pay.code_id = h.pay_stat_id
LEFT JOIN lookup_code shp ON shp.kind = 'shp_stat' AND shp.code_id = d.shp_stat_id
WHERE h.order_date >= TIMESTAMP '2026-04-01'
ORDER BY h.order_date DESC, d.ord_id DESC, d.seq
LIMIT 50000
