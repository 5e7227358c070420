-- Campaigns tied together by overlaps, through chains of any length.
WITH RECURSIVE offer AS (
    SELECT cmp_id, prd_id, start_date::DATE AS first_day, end_date::DATE AS last_day,
           greatest(discount, 0) AS cmp_discount
    FROM cmp_prd JOIN campaign USING (cmp_id)
    WHERE start_date::DATE <= end_date::DATE
),
link AS (
    SELECT DISTINCT a.cmp_id AS id, b.cmp_id AS other
    FROM offer a JOIN offer b ON b.prd_id = a.prd_id
    WHERE a.first_day <= b.last_day AND b.first_day <= a.last_day
),
reached(id, other) AS (
    SELECT cmp_id, cmp_id FROM campaign
    UNION
    SELECT reached.id, link.other FROM reached JOIN link ON link.id = reached.other
)
SELECT id AS cmp_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
