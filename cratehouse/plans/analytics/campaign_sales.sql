-- Sales of each campaign's products while it ran.
WITH sale AS (
    SELECT d.ord_id, d.prd_id, h.order_date::DATE AS order_day,
           round(greatest(d.qty, 0)::DECIMAL(28,4) * greatest(d.unit_price, 0)
                 - greatest(d.discount, 0), 2) AS amount
    FROM ord_dtl d
    JOIN ord_hdr h ON h.ord_id = d.ord_id
    JOIN product p ON p.prd_id = d.prd_id
    JOIN shop s ON s.shop_id = p.shop_id
),
offer AS (
    SELECT cmp_id, prd_id, start_date::DATE AS first_day, end_date::DATE AS last_day,
           greatest(discount, 0) AS cmp_discount
    FROM cmp_prd JOIN campaign USING (cmp_id)
    WHERE start_date::DATE <= end_date::DATE
),
promoted AS (FROM sale JOIN offer USING (prd_id) WHERE order_day BETWEEN first_day AND last_day),
listed AS (SELECT cmp_id, count(*) AS products FROM cmp_prd GROUP BY cmp_id)
SELECT cmp_id, coalesce(products, 0) AS product_count, count(DISTINCT prd_id) AS products_sold,
       count(DISTINCT ord_id) AS order_count, count(ord_id) AS line_count,
       coalesce(sum(amount), 0)::DECIMAL(22,2) AS amount
FROM campaign LEFT JOIN listed USING (cmp_id) LEFT JOIN promoted USING (cmp_id)
GROUP BY ALL
