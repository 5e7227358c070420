-- The product dimension once every edit has arrived. New keys are those of a single batch.
WITH version AS (
    SELECT prd_id, name, description, price, stock, discount, cat_id, prd_type_id, shop_id,
           NULL::BIGINT AS edit_id
    FROM product
    UNION ALL
    SELECT prd_id, name, description, price, stock, discount, cat_id, prd_type_id, shop_id, edit_id
    FROM catalog_edit WHERE entity = 'product' AND prd_id IS NOT NULL AND NOT is_deleted
),
latest AS (
    SELECT *, bool_and(edit_id IS NOT NULL) OVER (PARTITION BY prd_id) AS is_new
    FROM version
    QUALIFY row_number() OVER (PARTITION BY prd_id ORDER BY edit_id DESC NULLS LAST) = 1
)
SELECT row_number() OVER (ORDER BY is_new, prd_id) AS prd_key, prd_id,
       upper(replace(nullif(trim(name, ' '), ''), 'ß', 'SS')) AS prd_name,
       nullif(trim(description, ' '), '') AS description,
       greatest(price, 0)::DECIMAL(12,2) AS price, greatest(stock, 0) AS stock,
       greatest(discount, 0)::DECIMAL(12,2) AS discount, cat_id, prd_type_id, shop_id,
       edit_id AS last_edit_id
FROM latest
