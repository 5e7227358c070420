-- Each product's sales, beside its name, price and stock once every edit has arrived.
WITH version AS (
    SELECT prd_id, name, price, stock, NULL::BIGINT AS edit_id FROM product
    UNION ALL
    SELECT prd_id, name, price, stock, edit_id
    FROM catalog_edit WHERE entity = 'product' AND NOT is_deleted
), latest AS (
    SELECT * FROM version
    QUALIFY row_number() OVER (PARTITION BY prd_id ORDER BY edit_id DESC NULLS LAST) = 1
), sales AS (
    SELECT prd_id, count(*) AS line_count,
           sum(round(greatest(qty, 0)::DECIMAL(28,4) * greatest(unit_price, 0)
                     - greatest(ord_dtl.discount, 0), 2))::DECIMAL(22,2) AS sales_amount,
           max(strftime(order_date, '%Y%m%d')::INT) AS last_date_key
    FROM ord_dtl JOIN ord_hdr USING (ord_id) JOIN product USING (prd_id) JOIN shop USING (shop_id)
    GROUP BY prd_id
)
SELECT sales.*, upper(replace(nullif(trim(name, ' '), ''), 'ß', 'SS')) AS prd_name,
       greatest(price, 0)::DECIMAL(12,2) AS price, greatest(stock, 0) AS stock
FROM sales JOIN latest USING (prd_id)
