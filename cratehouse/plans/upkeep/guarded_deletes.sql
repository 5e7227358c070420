-- The outcome of the trial reset. No delete in it removes children of a later one.
WITH candidate AS (
    SELECT 'usr_type' AS target, code_id >= 4 AS matches,
           code_id IN (SELECT usr_type_id FROM app_user) AS in_use
    FROM lookup_code WHERE kind = 'usr_type'
    UNION ALL
    SELECT 'app_user', usr_id >= 4,
           usr_id IN (SELECT usr_id FROM shop UNION SELECT usr_id FROM ord_hdr)
    FROM app_user
    UNION ALL
    SELECT 'product', prd_id >= 3,
           prd_id IN (SELECT prd_id FROM ord_dtl UNION SELECT prd_id FROM cmp_prd)
    FROM product
    UNION ALL
    SELECT 'ord_hdr', ord_id >= 3, ord_id IN (SELECT ord_id FROM ord_dtl) FROM ord_hdr
    UNION ALL
    SELECT 'campaign', cmp_id >= 3, cmp_id IN (SELECT cmp_id FROM cmp_prd) FROM campaign
),
counted AS (
    SELECT target, count(matches) AS all_rows, count(*) FILTER (matches) AS matched_rows,
           count(*) FILTER (matches AND in_use) AS blocked_rows
    FROM (VALUES ('usr_type'), ('app_user'), ('product'), ('ord_hdr'), ('campaign')) t(target)
    LEFT JOIN candidate USING (target)
    GROUP BY target
)
SELECT target, matched_rows, blocked_rows, if(blocked_rows > 0, 'refused', 'done') AS status,
       all_rows - if(blocked_rows > 0, 0, matched_rows) AS rows_left
FROM counted
