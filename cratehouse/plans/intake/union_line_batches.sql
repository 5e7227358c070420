-- Stored and offered lines as one table.
SELECT 'stored' AS origin, NULL::BIGINT AS entry_id, ord_id, seq, qty,
       unit_price::DECIMAL(18,4) AS unit_price, discount::DECIMAL(18,4) AS discount, comment_text,
       rating::DECIMAL(18,4) AS rating, prd_id, shp_stat_id, created_at
FROM ord_dtl
UNION ALL
SELECT 'new', entry_id, ord_id, seq, qty, unit_price, discount, comment_text, rating, prd_id,
       shp_stat_id, NULL
FROM ord_dtl_entry
