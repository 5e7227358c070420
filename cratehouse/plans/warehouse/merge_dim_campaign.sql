-- The campaign dimension after a first load and the catalogue edits.
WITH edit AS (
    FROM catalog_edit WHERE entity = 'campaign' AND cmp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cmp_id ORDER BY edit_id DESC) = 1
),
first_load AS (SELECT cmp_id, row_number() OVER (ORDER BY cmp_id) AS first_key FROM campaign),
latest AS (
    SELECT cmp_id, name, discount, start_date, end_date, period_id,
           created_at, updated_at
    FROM campaign WHERE cmp_id NOT IN (SELECT cmp_id FROM edit WHERE NOT is_deleted)
    UNION ALL
    SELECT cmp_id, name, discount, start_date, end_date, period_id,
           created_at, updated_at
    FROM edit WHERE NOT is_deleted
)
SELECT row_number() OVER (ORDER BY first_key NULLS LAST, cmp_id) AS cmp_key, first_key, cmp_id,
       upper(replace(nullif(trim(name, ' '), ''), 'ß', 'SS')) AS cmp_name,
       greatest(discount, 0)::DECIMAL(12,2) AS discount, start_date, end_date, period_id,
       date_trunc('second', created_at) AS created_at,
       date_trunc('second', updated_at) AS updated_at
FROM latest LEFT JOIN first_load USING (cmp_id)
