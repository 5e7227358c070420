-- Each product's ratings and latest comment.
SELECT prd_id, count(*) AS review_count, count(*) FILTER (rating <= 2) AS low_count,
       avg(rating) AS mean_rating, median(rating::DOUBLE) AS median_rating,
       first(trim(comment_text, ' ') ORDER BY created_at DESC, ord_id DESC, seq DESC)
           FILTER (trim(comment_text, ' ') <> '') AS latest_comment
FROM ord_dtl
WHERE rating BETWEEN 1 AND 5
GROUP BY prd_id
