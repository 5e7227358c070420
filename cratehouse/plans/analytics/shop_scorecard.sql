-- Range, sales, buyers and reviews of every shop.
WITH sale AS (
    SELECT p.shop_id, d.ord_id, h.usr_id AS buyer, d.rating,
           round(greatest(d.qty, 0)::DECIMAL(28,4) * greatest(d.unit_price, 0)
                 - greatest(d.discount, 0), 2) AS amount
    FROM ord_dtl d
    JOIN ord_hdr h ON h.ord_id = d.ord_id
    JOIN product p ON p.prd_id = d.prd_id
    JOIN shop s ON s.shop_id = p.shop_id
),
listed AS (SELECT shop_id, count(*) AS products FROM product GROUP BY shop_id)
SELECT shop_id, coalesce(products, 0) AS product_count, count(ord_id) AS line_count,
       count(DISTINCT ord_id) AS order_count, count(DISTINCT buyer) AS buyer_count,
       coalesce(sum(amount), 0)::DECIMAL(22,2) AS amount,
       avg(rating) FILTER (rating BETWEEN 1 AND 5) AS line_rating,
       coalesce(rating_avg, 0)::DECIMAL(5,2) AS rating_avg
FROM shop LEFT JOIN listed USING (shop_id) LEFT JOIN sale USING (shop_id)
GROUP BY ALL
