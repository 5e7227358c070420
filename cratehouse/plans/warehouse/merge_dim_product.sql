-- The product dimension after a first load and the catalogue edits.
WITH edit AS (
    FROM catalog_edit WHERE entity = 'product' AND prd_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY prd_id ORDER BY edit_id DESC) = 1
),
first_load AS (SELECT prd_id, row_number() OVER (ORDER BY prd_id) AS first_key FROM product),
latest AS (
    SELECT prd_id, name, description, price, stock, discount, cat_id, prd_type_id, shop_id,
           created_at, updated_at
    FROM product WHERE prd_id NOT IN (SELECT prd_id FROM edit WHERE NOT is_deleted)
    UNION ALL
    SELECT prd_id, name, description, price, stock, discount, cat_id, prd_type_id, shop_id,
           created_at, updated_at
    FROM edit WHERE NOT is_deleted
)
SELECT row_number() OVER (ORDER BY first_key NULLS LAST, prd_id) AS prd_key, first_key, prd_id,
       upper(replace(nullif(trim(name, ' '), ''), 'ß', 'SS')) AS prd_name,
       nullif(trim(description, ' '), '') AS description,
       greatest(price, 0)::DECIMAL(12,2) AS price, greatest(stock, 0) AS stock,
       greatest(discount, 0)::DECIMAL(12,2) AS discount, cat_id, prd_type_id, shop_id,
       date_trunc('second', created_at) AS created_at,
       date_trunc('second', updated_at) AS updated_at
FROM latest LEFT JOIN first_load USING (prd_id)
