-- The bridge once every offer has arrived.
WITH pair AS (
    SELECT cmp_id, prd_id, false AS is_offer FROM cmp_prd
    UNION ALL
    SELECT cmp_id, prd_id, true
    FROM cmp_prd_entry SEMI JOIN campaign USING (cmp_id) SEMI JOIN product USING (prd_id)
)
SELECT cmp_id, prd_id, bool_and(is_offer) AS is_new FROM pair GROUP BY cmp_id, prd_id
