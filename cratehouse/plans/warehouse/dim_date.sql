-- The calendar over the span of orders and campaigns.
WITH bounds AS (
    SELECT least(min(order_date), (SELECT min(start_date) FROM campaign))::DATE AS first_day,
           greatest(max(order_date), (SELECT max(end_date) FROM campaign))::DATE AS last_day
    FROM ord_hdr
    HAVING count(*) > 0
),
days AS (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS d FROM bounds)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS date_value, day(d)::INT AS day_of_month,
       (dayofweek(d) + 1)::INT AS day_of_week_num, upper(dayname(d)) AS day_name,
       week(d)::INT AS week_of_year, month(d)::INT AS month_num, upper(monthname(d)) AS month_name,
       quarter(d)::INT AS quarter_num, year(d)::INT AS year_num,
       CASE WHEN isodow(d) >= 6 THEN 'Y' ELSE 'N' END AS is_weekend
FROM days
