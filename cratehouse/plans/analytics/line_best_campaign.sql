-- For each line sold during a campaign, the one with the best discount.
WITH sale AS (
    SELECT d.ord_id, d.seq, d.prd_id, h.order_date::DATE AS order_day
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
)
SELECT ord_id, seq, prd_id, count(*) AS campaign_count,
       first(cmp_id ORDER BY cmp_discount DESC, cmp_id) AS cmp_id,
       max(cmp_discount)::DECIMAL(12,2) AS cmp_discount
FROM sale JOIN offer USING (prd_id)
WHERE order_day BETWEEN first_day AND last_day
GROUP BY ord_id, seq, prd_id
