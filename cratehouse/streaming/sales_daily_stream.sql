-- Header totals per day once every header has arrived.
SELECT order_date::DATE AS order_day,
       sum(greatest(total_amount, 0))::DECIMAL(22,2) AS gross_amount,
       sum(greatest(total_discount, 0))::DECIMAL(22,2) AS total_discount,
       sum(greatest(total_amount, 0) - greatest(total_discount, 0))::DECIMAL(22,2) AS net_amount,
       count(*) AS order_count
FROM ord_hdr
WHERE order_date IS NOT NULL
GROUP BY ALL
