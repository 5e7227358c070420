-- Orders by a single id, a closed range and an open range.
SELECT 'equal' AS selection, ord_id, order_date, pay_stat_id FROM ord_hdr WHERE ord_id = 123
UNION ALL
SELECT 'between', ord_id, order_date, pay_stat_id FROM ord_hdr WHERE ord_id BETWEEN 1 AND 200
UNION ALL
SELECT 'at_least', ord_id, order_date, pay_stat_id FROM ord_hdr WHERE ord_id >= 3
