-- Every buyer's scores for recency, frequency and money.
WITH buyer AS (
    SELECT usr_id, (DATE '2026-06-30' - max(order_date::DATE))::INT AS recency_days,
           count(*) AS order_count,
           sum(greatest(total_amount, 0) - greatest(total_discount, 0))::DECIMAL(22,2) AS net_amount
    FROM ord_hdr
    WHERE order_date::DATE <= DATE '2026-06-30'
    GROUP BY usr_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY net_amount) - 1) // count(*) OVER ())::INT
           AS money_score
FROM buyer
