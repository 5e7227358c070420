-- Orders whose header totals disagree with their lines.
WITH compared AS (
    SELECT h.ord_id, if(count(d.seq) = 0, 'no_lines', 'differs') AS finding,
           count(d.seq) AS line_count,
           greatest(h.total_amount, 0)::DECIMAL(12,2) AS total_amount,
           round(sum(greatest(d.qty, 0)::DECIMAL(28,4) * greatest(d.unit_price, 0)), 2)
               ::DECIMAL(22,2) AS line_gross,
           greatest(h.total_discount, 0)::DECIMAL(12,2) AS total_discount,
           sum(greatest(d.discount, 0))::DECIMAL(22,2) AS line_discount
    FROM ord_hdr h LEFT JOIN ord_dtl d ON d.ord_id = h.ord_id
    GROUP BY h.ord_id, h.total_amount, h.total_discount
)
SELECT * FROM compared
WHERE line_count = 0
   OR abs(total_amount - line_gross) > 0.01
   OR abs(total_discount - line_discount) > 0.01
