-- Each shop's monthly sales, growth and market share.
WITH sale AS (
    SELECT p.shop_id, date_trunc('month', h.order_date)::DATE AS month_start,
           round(greatest(d.qty, 0)::DECIMAL(28,4) * greatest(d.unit_price, 0)
                 - greatest(d.discount, 0), 2) AS amount
    FROM ord_dtl d
    JOIN ord_hdr h ON h.ord_id = d.ord_id
    JOIN product p ON p.prd_id = d.prd_id
    JOIN shop s ON s.shop_id = p.shop_id
    WHERE h.order_date IS NOT NULL
),
monthly AS (SELECT shop_id, month_start, sum(amount) AS amount FROM sale GROUP BY ALL),
market AS (SELECT month_start, sum(amount) AS amount FROM sale GROUP BY ALL)
SELECT m.shop_id, m.month_start, m.amount::DECIMAL(22,2) AS amount,
       coalesce(prior.amount, 0)::DECIMAL(22,2) AS previous_amount,
       CASE WHEN prior.amount > 0 THEN (m.amount - prior.amount) / prior.amount END AS growth,
       CASE WHEN market.amount > 0 THEN m.amount / market.amount END AS market_share
FROM monthly m
JOIN market ON market.month_start = m.month_start
LEFT JOIN monthly prior
       ON prior.shop_id = m.shop_id AND prior.month_start + INTERVAL 1 MONTH = m.month_start
