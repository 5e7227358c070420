-- The twenty sellers with the lowest ids.
SELECT (row_number() OVER (ORDER BY usr_id))::INT AS seller_no, usr_id, username
FROM app_user
WHERE usr_type_id = 3
QUALIFY seller_no <= 20
