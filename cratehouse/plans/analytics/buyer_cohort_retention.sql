-- Buyers of each first-order month who order in each later month.
WITH dated AS (
    SELECT usr_id, date_trunc('month', order_date)::DATE AS order_month,
           date_trunc('month', min(order_date) OVER (PARTITION BY usr_id))::DATE AS cohort_month,
           greatest(total_amount, 0) - greatest(total_discount, 0) AS net
    FROM ord_hdr WHERE order_date IS NOT NULL
),
cohort AS (SELECT cohort_month, count(DISTINCT usr_id) AS cohort_size FROM dated GROUP BY ALL)
SELECT cohort_month, datediff('month', cohort_month, order_month)::INT AS months_since, cohort_size,
       count(DISTINCT usr_id) AS active_buyers, count(DISTINCT usr_id) / cohort_size AS retention,
       sum(net)::DECIMAL(22,2) AS net_amount
FROM dated JOIN cohort USING (cohort_month)
GROUP BY cohort_month, order_month, cohort_size
