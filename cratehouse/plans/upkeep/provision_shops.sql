-- The shops opened for the first twenty sellers who have none.
WITH chosen AS (
    SELECT usr_id, row_number() OVER (ORDER BY usr_id) AS turn
    FROM app_user ANTI JOIN shop USING (usr_id)
    WHERE usr_type_id = 3
    QUALIFY turn <= 20
)
SELECT (SELECT coalesce(max(shop_id), 0) FROM shop) + turn AS shop_id,
       'New shop ' || turn AS shop_name, NULL::DECIMAL(3,2) AS rating_avg, usr_id
FROM chosen
