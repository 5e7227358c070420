-- The shop dimension after a first load and the catalogue edits.
WITH edit AS (
    FROM catalog_edit WHERE entity = 'shop' AND shop_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY edit_id DESC) = 1
),
first_load AS (SELECT shop_id, row_number() OVER (ORDER BY shop_id) AS first_key FROM shop),
latest AS (
    SELECT shop_id, shop_name AS name, rating_avg, usr_id,
           created_at, updated_at
    FROM shop WHERE shop_id NOT IN (SELECT shop_id FROM edit WHERE NOT is_deleted)
    UNION ALL
    SELECT shop_id, name, rating_avg, usr_id,
           created_at, updated_at
    FROM edit WHERE NOT is_deleted
)
SELECT row_number() OVER (ORDER BY first_key NULLS LAST, shop_id) AS shop_key, first_key, shop_id,
       upper(replace(nullif(trim(name, ' '), ''), 'ß', 'SS')) AS shop_name,
       coalesce(rating_avg, 0)::DECIMAL(5,2) AS rating_avg, usr_id,
       date_trunc('second', created_at) AS created_at,
       date_trunc('second', updated_at) AS updated_at
FROM latest LEFT JOIN first_load USING (shop_id)
