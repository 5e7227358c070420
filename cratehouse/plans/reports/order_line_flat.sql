-- Every sale line with its calendar, product, shop, status and header attributes.
WITH keyed_product AS (SELECT *, row_number() OVER (ORDER BY prd_id) AS prd_key FROM product),
keyed_shop AS (SELECT *, row_number() OVER (ORDER BY shop_id) AS shop_key FROM shop)
SELECT strftime(h.order_date, '%Y%m%d')::INT AS order_date_key, h.order_date::DATE AS date_value,
       month(h.order_date)::INT AS month_num, upper(monthname(h.order_date)) AS month_name,
       quarter(h.order_date)::INT AS quarter_num, year(h.order_date)::INT AS year_num,
       CASE isodow(h.order_date) >= 6 WHEN true THEN 'Y' WHEN false THEN 'N' END AS is_weekend,
       cat.code_id AS cat_id, cat.name AS cat_name,
       nullif(trim(d.comment_text, ' '), '') AS comment_text,
       nullif(trim(p.description, ' '), '') AS description,
       round(greatest(d.qty, 0)::DECIMAL(28,4) * greatest(d.unit_price, 0)
             - greatest(d.discount, 0), 2)::DECIMAL(12,2) AS line_amount,
       greatest(d.discount, 0)::DECIMAL(12,2) AS line_discount,
       (greatest(d.qty, 0)::DECIMAL(28,4) * greatest(d.unit_price, 0))::DECIMAL(31,6) AS list_price,
       d.ord_id, h.order_date, h.pay_stat_id, pay.name AS pay_stat_name,
       greatest(p.discount, 0)::DECIMAL(12,2) AS prd_discount, p.prd_id, p.prd_key,
       upper(replace(nullif(trim(p.name, ' '), ''), 'ß', 'SS')) AS prd_name,
       p.prd_type_id, typ.name AS prd_type_name, greatest(d.qty, 0) AS qty, d.rating,
       coalesce(s.rating_avg, 0)::DECIMAL(5,2) AS rating_avg, d.seq, s.shop_id, s.shop_key,
       upper(replace(nullif(trim(s.shop_name, ' '), ''), 'ß', 'SS')) AS shop_name,
       d.shp_stat_id, shp.name AS shp_stat_name,
       greatest(h.total_amount, 0)::DECIMAL(12,2) AS total_amount,
       greatest(h.total_discount, 0)::DECIMAL(12,2) AS total_discount,
       greatest(d.unit_price, 0)::DECIMAL(12,2) AS unit_price, h.usr_id
FROM ord_dtl d
JOIN ord_hdr h ON h.ord_id = d.ord_id
JOIN keyed_product p ON p.prd_id = d.prd_id
JOIN keyed_shop s ON s.shop_id = p.shop_id
LEFT JOIN lookup_code cat ON cat.kind = 'category' AND cat.code_id = p.cat_id
LEFT JOIN lookup_code typ ON typ.kind = 'prd_type' AND typ.code_id = p.prd_type_id
LEFT JOIN lookup_code pay ON pay.kind = 'pay_stat' AND pay.code_id = h.pay_stat_id
LEFT JOIN lookup_code shp ON shp.kind = 'shp_stat' AND shp.code_id = d.shp_stat_id
