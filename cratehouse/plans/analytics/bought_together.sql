-- For each product, the five products that share the most baskets with it.
WITH item AS (SELECT DISTINCT ord_id, prd_id FROM ord_dtl),
support AS (SELECT prd_id, count(*) AS baskets FROM item GROUP BY prd_id),
pair AS (
    SELECT a.prd_id, b.prd_id AS other_prd_id, count(*) AS baskets
    FROM item a JOIN item b ON b.ord_id = a.ord_id AND b.prd_id <> a.prd_id
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT pair.prd_id,
       (row_number() OVER (PARTITION BY pair.prd_id ORDER BY pair.baskets DESC, other_prd_id))::INT
           AS pair_rank,
       other_prd_id, pair.baskets, pair.baskets / own.baskets AS confidence,
       confidence / (other.baskets / (SELECT count(DISTINCT ord_id) FROM item)) AS lift
FROM pair
JOIN support own ON own.prd_id = pair.prd_id
JOIN support other ON other.prd_id = pair.other_prd_id
QUALIFY pair_rank <= 5
