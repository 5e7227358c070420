-- Sales per category by month, quarter, year and overall.
WITH sale AS (
    SELECT d.ord_id, p.cat_id, greatest(d.qty, 0) AS qty, year(h.order_date)::INT AS year_num,
           quarter(h.order_date)::INT AS quarter_num, month(h.order_date)::INT AS month_num,
           round(greatest(d.qty, 0)::DECIMAL(28,4) * greatest(d.unit_price, 0)
                 - greatest(d.discount, 0), 2) AS amount
    FROM ord_dtl d
    JOIN ord_hdr h ON h.ord_id = d.ord_id
    JOIN product p ON p.prd_id = d.prd_id
    JOIN shop s ON s.shop_id = p.shop_id
    WHERE h.order_date IS NOT NULL
)
SELECT CASE grouping(year_num, quarter_num, month_num)
            WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
       year_num, quarter_num, month_num, sale.cat_id, code.name AS cat_name,
       count(*) AS line_count, count(DISTINCT ord_id) AS order_count,
       sum(qty)::DECIMAL(28,4) AS qty, sum(amount)::DECIMAL(22,2) AS amount
FROM sale
LEFT JOIN lookup_code code ON code.kind = 'category' AND code.code_id = sale.cat_id
GROUP BY sale.cat_id, code.name, ROLLUP (year_num, quarter_num, month_num)
