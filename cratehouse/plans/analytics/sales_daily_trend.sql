-- Daily net sales on a gapless calendar, with trailing figures.
WITH days AS (
    SELECT unnest(generate_series(min(order_date)::DATE, max(order_date)::DATE, INTERVAL 1 DAY))
           ::DATE AS order_day
    FROM ord_hdr
),
daily AS (
    SELECT order_day, count(ord_id) AS order_count,
           sum(greatest(total_amount, 0) - greatest(total_discount, 0))::DECIMAL(22,2) AS net_amount
    FROM days LEFT JOIN ord_hdr ON order_date::DATE = order_day
    GROUP BY order_day
)
SELECT order_day, order_count, net_amount,
       (sum(net_amount) OVER (ORDER BY order_day ROWS 6 PRECEDING))::DECIMAL(22,2) AS net_7_days,
       (sum(net_amount) OVER (PARTITION BY date_trunc('month', order_day) ORDER BY order_day))
           ::DECIMAL(22,2) AS net_month_to_date,
       lag(net_amount, 364) OVER (ORDER BY order_day) AS net_prior_year
FROM daily
