-- Each day's orders, and those of them stored on a later day.
WITH dated AS (
    SELECT order_date::DATE AS order_day,
           greatest(total_amount, 0) - greatest(total_discount, 0) AS net,
           greatest(created_at::DATE - order_date::DATE, 0) AS delay
    FROM ord_hdr WHERE order_date IS NOT NULL
)
SELECT order_day, count(*) AS order_count, sum(net)::DECIMAL(22,2) AS net_amount,
       count(*) FILTER (delay > 0) AS late_count,
       coalesce(sum(net) FILTER (delay > 0), 0)::DECIMAL(22,2) AS late_net_amount,
       max(delay)::INT AS max_delay_days
FROM dated
GROUP BY order_day
