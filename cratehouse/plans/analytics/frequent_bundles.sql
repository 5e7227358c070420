-- Sets of two to four products in at least five baskets.
WITH item AS (SELECT DISTINCT ord_id, prd_id FROM ord_dtl),
ones AS (SELECT ord_id, [prd_id] AS products FROM item),
twos AS (
    SELECT s.ord_id, list_append(s.products, i.prd_id) AS products
    FROM ones s JOIN item i ON i.ord_id = s.ord_id AND i.prd_id > s.products[-1]
    QUALIFY count(*) OVER (PARTITION BY s.products, i.prd_id) >= 5
),
threes AS (
    SELECT s.ord_id, list_append(s.products, i.prd_id) AS products
    FROM twos s JOIN item i ON i.ord_id = s.ord_id AND i.prd_id > s.products[-1]
    QUALIFY count(*) OVER (PARTITION BY s.products, i.prd_id) >= 5
),
fours AS (
    SELECT s.ord_id, list_append(s.products, i.prd_id) AS products
    FROM threes s JOIN item i ON i.ord_id = s.ord_id AND i.prd_id > s.products[-1]
    QUALIFY count(*) OVER (PARTITION BY s.products, i.prd_id) >= 5
)
SELECT array_to_string(products, ',') AS prd_ids, len(products)::INT AS set_size,
       count(*) AS baskets
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY products
