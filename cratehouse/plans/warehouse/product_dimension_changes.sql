-- What the pending edits would change in the product dimension.
WITH edit AS (
    FROM catalog_edit WHERE entity = 'product' AND prd_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY prd_id ORDER BY edit_id DESC) = 1
),
compared AS (
    SELECT e.prd_id, e.is_deleted, p.prd_id IS NOT NULL AS is_stored,
           concat_ws(',',
               CASE WHEN upper(replace(nullif(trim(e.name, ' '), ''), 'ß', 'SS'))
                   IS DISTINCT FROM upper(replace(nullif(trim(p.name, ' '), ''), 'ß', 'SS'))
                   THEN 'name' END,
               CASE WHEN nullif(trim(e.description, ' '), '')
                   IS DISTINCT FROM nullif(trim(p.description, ' '), '') THEN 'description' END,
               CASE WHEN greatest(e.price, 0) <> greatest(p.price, 0) THEN 'price' END,
               CASE WHEN greatest(e.stock, 0) <> greatest(p.stock, 0) THEN 'stock' END,
               CASE WHEN greatest(e.discount, 0) <> greatest(p.discount, 0) THEN 'discount' END,
               CASE WHEN e.cat_id IS DISTINCT FROM p.cat_id THEN 'cat_id' END,
               CASE WHEN e.prd_type_id IS DISTINCT FROM p.prd_type_id THEN 'prd_type_id' END,
               CASE WHEN e.shop_id IS DISTINCT FROM p.shop_id THEN 'shop_id' END
           ) AS differing
    FROM edit e LEFT JOIN product p ON p.prd_id = e.prd_id
)
SELECT prd_id,
       CASE WHEN is_deleted AND is_stored THEN 'retired'
            WHEN is_deleted THEN 'never_loaded'
            WHEN NOT is_stored THEN 'added'
            WHEN differing <> '' THEN 'changed'
            ELSE 'same' END AS change_kind,
       CASE WHEN change_kind = 'changed' THEN differing END AS changed_columns
FROM compared
