-- Each shop's fact lines before and after the catalogue edits.
WITH shop_edit AS (
    FROM catalog_edit WHERE entity = 'shop' AND shop_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY edit_id DESC) = 1
),
product_edit AS (
    FROM catalog_edit WHERE entity = 'product' AND prd_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY prd_id ORDER BY edit_id DESC) = 1
),
every_shop AS (SELECT shop_id FROM shop UNION SELECT shop_id FROM shop_edit WHERE NOT is_deleted),
edited_product AS (
    SELECT prd_id, shop_id FROM product WHERE prd_id NOT IN (SELECT prd_id FROM product_edit)
    UNION ALL
    SELECT prd_id, shop_id FROM product_edit WHERE NOT is_deleted
),
line AS (
    SELECT d.prd_id,
           round(greatest(d.qty, 0)::DECIMAL(28,4) * greatest(d.unit_price, 0)
                 - greatest(d.discount, 0), 2) AS amount
    FROM ord_dtl d JOIN ord_hdr USING (ord_id)
),
earlier AS (
    SELECT shop_id, count(*) AS lines, sum(amount) AS amount
    FROM line JOIN product USING (prd_id) JOIN shop USING (shop_id) GROUP BY shop_id
),
later AS (
    SELECT shop_id, count(*) AS lines, sum(amount) AS amount
    FROM line JOIN edited_product USING (prd_id) GROUP BY shop_id
)
SELECT shop_id,
       coalesce(earlier.lines, 0) AS lines_before,
       coalesce(earlier.amount, 0)::DECIMAL(22,2) AS amount_before,
       coalesce(later.lines, 0) AS lines_after,
       coalesce(later.amount, 0)::DECIMAL(22,2) AS amount_after
FROM every_shop LEFT JOIN earlier USING (shop_id) LEFT JOIN later USING (shop_id)
