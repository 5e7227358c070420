-- Products on at least a thousandth of all lines.
SELECT prd_id, count(*) AS line_count, (SELECT count(*) FROM ord_dtl) AS total_lines
FROM ord_dtl
GROUP BY prd_id
HAVING count(*) * 1000 >= (SELECT count(*) FROM ord_dtl)
