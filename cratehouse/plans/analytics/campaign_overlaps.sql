-- Pairs of campaigns that promote the same product on the same day.
WITH offer AS (
    SELECT cmp_id, prd_id, start_date::DATE AS first_day, end_date::DATE AS last_day,
           greatest(discount, 0) AS cmp_discount
    FROM cmp_prd JOIN campaign USING (cmp_id)
    WHERE start_date::DATE <= end_date::DATE
)
SELECT a.cmp_id AS cmp_id_a, b.cmp_id AS cmp_id_b, count(*) AS shared_products,
       greatest(a.first_day, b.first_day) AS first_day, least(a.last_day, b.last_day) AS last_day
FROM offer a
JOIN offer b ON b.prd_id = a.prd_id AND b.cmp_id > a.cmp_id
WHERE a.first_day <= b.last_day AND b.first_day <= a.last_day
GROUP BY ALL
