-- What the catalogue edits do to tables that have taken none before.
WITH edit AS (
    SELECT DISTINCT *,
           CASE entity WHEN 'shop' THEN shop_id WHEN 'product' THEN prd_id ELSE cmp_id END AS id
    FROM catalog_edit
),
claim AS (
    FROM edit
    WHERE entity = 'shop' AND NOT is_deleted AND id IS NOT NULL
      AND strlen(name) BETWEEN 1 AND 100 AND usr_id IN (SELECT usr_id FROM app_user)
),
first_shop AS (
    FROM (SELECT usr_id, shop_id, edit_id FROM claim UNION ALL SELECT usr_id, shop_id, NULL FROM shop)
    QUALIFY row_number() OVER (PARTITION BY usr_id ORDER BY edit_id NULLS FIRST, shop_id) = 1
),
valid_shop_edit AS (
    FROM claim SEMI JOIN first_shop USING (usr_id, shop_id)
    UNION ALL
    FROM edit ANTI JOIN product USING (shop_id) WHERE entity = 'shop' AND is_deleted
),
open_shop AS (
    SELECT id FROM (
        SELECT id, edit_id, is_deleted FROM valid_shop_edit
        UNION ALL SELECT shop_id, NULL, false FROM shop
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY edit_id DESC NULLS LAST) = 1
        AND NOT is_deleted
),
valid AS (
    FROM valid_shop_edit
    UNION ALL
    FROM edit WHERE entity = 'product' AND CASE
        WHEN is_deleted THEN id NOT IN (SELECT prd_id FROM ord_dtl UNION SELECT prd_id FROM cmp_prd)
        ELSE strlen(name) BETWEEN 1 AND 100 AND strlen(coalesce(description, '')) <= 255
            AND cat_id IN (SELECT code_id FROM lookup_code WHERE kind = 'category')
            AND prd_type_id IN (SELECT code_id FROM lookup_code WHERE kind = 'prd_type')
            AND shop_id IN (FROM open_shop)
    END
    UNION ALL
    FROM edit WHERE entity = 'campaign' AND CASE
        WHEN is_deleted THEN id NOT IN (SELECT cmp_id FROM cmp_prd)
        ELSE strlen(coalesce(name, '')) <= 100
            AND period_id IN (SELECT code_id FROM lookup_code WHERE kind = 'period')
    END
),
settled AS (
    SELECT edit_id, edit_id = max(edit_id) OVER (PARTITION BY entity, id) AS counts
    FROM valid WHERE id IS NOT NULL
),
stored(entity, id, was_stored) AS (
    SELECT 'shop', shop_id, true FROM shop
    UNION ALL SELECT 'product', prd_id, true FROM product
    UNION ALL SELECT 'campaign', cmp_id, true FROM campaign
)
SELECT entity AS table_name,
       count(*) FILTER (counts AND NOT is_deleted AND was_stored IS NULL) AS added_rows,
       count(*) FILTER (counts AND NOT is_deleted AND was_stored) AS replaced_rows,
       count(*) FILTER (counts AND is_deleted AND was_stored) AS removed_rows,
       count(*) FILTER (NOT counts) AS superseded_edits,
       count(edit_id) FILTER (counts IS NULL) AS refused_edits
FROM (VALUES ('shop'), ('product'), ('campaign')) t(entity)
LEFT JOIN edit USING (entity)
LEFT JOIN settled USING (edit_id)
LEFT JOIN stored USING (entity, id)
GROUP BY entity
