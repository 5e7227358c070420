-- The order ids left after purging orders dated before the last twelve months.
WITH mention AS (
    SELECT ord_id, true AS is_header FROM ord_hdr UNION ALL SELECT ord_id, false FROM ord_dtl
)
SELECT ord_id, bool_or(is_header) AS has_header, count(*) FILTER (NOT is_header) AS line_count
FROM mention
WHERE ord_id NOT IN (SELECT ord_id FROM ord_hdr WHERE order_date < TIMESTAMP '2025-07-01')
GROUP BY ord_id
