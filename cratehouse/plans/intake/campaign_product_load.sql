-- The answer to each product offered for a campaign.
WITH judged AS (
    SELECT entry_id, cmp_id, prd_id,
           CASE WHEN cmp_id IS NULL OR prd_id IS NULL THEN 'missing_value'
                WHEN cmp_id NOT IN (SELECT cmp_id FROM campaign)
                  OR prd_id NOT IN (SELECT prd_id FROM product) THEN 'unknown_parent'
                WHEN EXISTS (FROM cmp_prd c WHERE c.cmp_id = e.cmp_id AND c.prd_id = e.prd_id)
                  OR entry_id > min(entry_id) OVER (PARTITION BY cmp_id, prd_id) THEN 'exists'
                ELSE 'added' END AS status
    FROM (SELECT DISTINCT * FROM cmp_prd_entry) e
),
stored AS (SELECT cmp_id, max(seq) AS last_seq FROM cmp_prd GROUP BY cmp_id)
SELECT entry_id, status, cmp_id, prd_id,
       CASE WHEN status = 'added' THEN coalesce(last_seq, 0)
            + row_number() OVER (PARTITION BY cmp_id, status ORDER BY entry_id) END AS seq
FROM judged LEFT JOIN stored USING (cmp_id)
