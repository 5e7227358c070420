-- The order fact.
SELECT ord_id, order_date, strftime(order_date, '%Y%m%d')::INT AS order_date_key, usr_id,
       pay_stat_id, greatest(total_amount, 0)::DECIMAL(12,2) AS total_amount,
       greatest(total_discount, 0)::DECIMAL(12,2) AS total_discount
FROM ord_hdr
