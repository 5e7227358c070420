-- The text columns of the source tables against their limits in bytes.
WITH measured(table_name, column_name, byte_limit, sizes) AS (
    SELECT 'lookup_code', 'name', 100, list(strlen(name)) FROM lookup_code
    UNION ALL SELECT 'app_user', 'username', 50, list(strlen(username)) FROM app_user
    UNION ALL SELECT 'app_user', 'password', 100, list(strlen(password)) FROM app_user
    UNION ALL SELECT 'app_user', 'name', 100, list(strlen(name)) FROM app_user
    UNION ALL SELECT 'app_user', 'email', 100, list(strlen(email)) FROM app_user
    UNION ALL SELECT 'app_user', 'address1', 200, list(strlen(address1)) FROM app_user
    UNION ALL SELECT 'app_user', 'address2', 200, list(strlen(address2)) FROM app_user
    UNION ALL SELECT 'app_user', 'tel1', 20, list(strlen(tel1)) FROM app_user
    UNION ALL SELECT 'app_user', 'tel2', 20, list(strlen(tel2)) FROM app_user
    UNION ALL SELECT 'shop', 'shop_name', 100, list(strlen(shop_name)) FROM shop
    UNION ALL SELECT 'product', 'name', 100, list(strlen(name)) FROM product
    UNION ALL SELECT 'product', 'description', 255, list(strlen(description)) FROM product
    UNION ALL SELECT 'ord_dtl', 'comment_text', 255, list(strlen(comment_text)) FROM ord_dtl
    UNION ALL SELECT 'campaign', 'name', 100, list(strlen(name)) FROM campaign
)
SELECT table_name, column_name, byte_limit, list_max(sizes)::INT AS longest,
       coalesce(len([size FOR size IN sizes IF size = byte_limit]), 0) AS rows_at_limit,
       coalesce(len([size FOR size IN sizes IF size > byte_limit]), 0) AS rows_over_limit
FROM measured
