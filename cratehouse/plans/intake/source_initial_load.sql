-- The rows of an export that break a constraint, or depend on a row that does.
WITH code AS (
    SELECT *, CASE
        WHEN kind <> 'period' AND coalesce(name, '') = '' OR kind = 'prd_type' AND cat_id IS NULL
            THEN 'missing_value'
        WHEN strlen(name) > if(kind IN ('pay_stat', 'shp_stat'), 50, 100) THEN 'too_large'
    END AS reason
    FROM lookup_code
), type_faults AS (
    SELECT t.code_id, t.cat_id, t.name, CASE
        WHEN t.reason IS NOT NULL THEN t.reason
        WHEN c.code_id IS NULL THEN 'unknown_parent'
        WHEN c.reason IS NOT NULL THEN 'refused_parent'
    END AS fault
    FROM code t LEFT JOIN code c ON c.kind = 'category' AND c.code_id = t.cat_id
    WHERE t.kind = 'prd_type'
), product_types AS (
    SELECT code_id, coalesce(fault, CASE
        WHEN code_id > min(code_id) OVER (PARTITION BY fault, cat_id, name) THEN 'duplicate'
    END) AS reason
    FROM type_faults
), user_faults AS (
    SELECT usr_id, username, CASE
        WHEN coalesce(username, '') = '' OR coalesce(password, '') = '' THEN 'missing_value'
        WHEN strlen(username) > 50 OR greatest(strlen(tel1), strlen(tel2)) > 20
            OR greatest(strlen(password), strlen(u.name), strlen(email)) > 100
            OR greatest(strlen(address1), strlen(address2)) > 200 THEN 'too_large'
        WHEN c.code_id IS NULL THEN 'unknown_parent'
        WHEN c.reason IS NOT NULL THEN 'refused_parent'
    END AS fault
    FROM app_user u LEFT JOIN code c ON c.kind = 'usr_type' AND c.code_id = u.usr_type_id
), users AS (
    SELECT usr_id, coalesce(fault, CASE
        WHEN usr_id > min(usr_id) OVER (PARTITION BY fault, username) THEN 'duplicate'
    END) AS reason
    FROM user_faults
), shop_faults AS (
    SELECT shop_id, s.usr_id, CASE
        WHEN coalesce(shop_name, '') = '' THEN 'missing_value'
        WHEN strlen(shop_name) > 100 THEN 'too_large'
        WHEN u.usr_id IS NULL THEN 'unknown_parent'
        WHEN u.reason IS NOT NULL THEN 'refused_parent'
    END AS fault
    FROM shop s LEFT JOIN users u ON u.usr_id = s.usr_id
), shops AS (
    SELECT shop_id, coalesce(fault, CASE
        WHEN shop_id > min(shop_id) OVER (PARTITION BY fault, usr_id) THEN 'duplicate'
    END) AS reason
    FROM shop_faults
), products AS (
    SELECT prd_id, CASE
        WHEN coalesce(p.name, '') = '' THEN 'missing_value'
        WHEN strlen(p.name) > 100 OR strlen(description) > 255 THEN 'too_large'
        WHEN c.code_id IS NULL OR t.code_id IS NULL OR s.shop_id IS NULL THEN 'unknown_parent'
        WHEN coalesce(c.reason, t.reason, s.reason) IS NOT NULL THEN 'refused_parent'
    END AS reason
    FROM product p
    LEFT JOIN code c ON c.kind = 'category' AND c.code_id = p.cat_id
    LEFT JOIN product_types t ON t.code_id = p.prd_type_id
    LEFT JOIN shops s ON s.shop_id = p.shop_id
), orders AS (
    SELECT ord_id, CASE
        WHEN u.usr_id IS NULL OR c.code_id IS NULL THEN 'unknown_parent'
        WHEN coalesce(u.reason, c.reason) IS NOT NULL THEN 'refused_parent'
    END AS reason
    FROM ord_hdr h
    LEFT JOIN users u ON u.usr_id = h.usr_id
    LEFT JOIN code c ON c.kind = 'pay_stat' AND c.code_id = h.pay_stat_id
), lines AS (
    SELECT d.ord_id, seq, CASE
        WHEN strlen(comment_text) > 255 THEN 'too_large'
        WHEN o.ord_id IS NULL OR p.prd_id IS NULL OR c.code_id IS NULL THEN 'unknown_parent'
        WHEN coalesce(o.reason, p.reason, c.reason) IS NOT NULL THEN 'refused_parent'
    END AS reason
    FROM ord_dtl d
    LEFT JOIN orders o ON o.ord_id = d.ord_id
    LEFT JOIN products p ON p.prd_id = d.prd_id
    LEFT JOIN code c ON c.kind = 'shp_stat' AND c.code_id = d.shp_stat_id
), campaigns AS (
    SELECT cmp_id, CASE
        WHEN strlen(m.name) > 100 THEN 'too_large'
        WHEN c.code_id IS NULL THEN 'unknown_parent'
        WHEN c.reason IS NOT NULL THEN 'refused_parent'
    END AS reason
    FROM campaign m LEFT JOIN code c ON c.kind = 'period' AND c.code_id = m.period_id
), listings AS (
    SELECT l.cmp_id, l.prd_id, CASE
        WHEN m.cmp_id IS NULL OR p.prd_id IS NULL THEN 'unknown_parent'
        WHEN coalesce(m.reason, p.reason) IS NOT NULL THEN 'refused_parent'
    END AS reason
    FROM cmp_prd l
    LEFT JOIN campaigns m ON m.cmp_id = l.cmp_id
    LEFT JOIN products p ON p.prd_id = l.prd_id
)
SELECT * FROM (
    SELECT 'lookup_code' AS table_name, concat_ws('|', kind, code_id) AS key_text, reason
    FROM code WHERE kind <> 'prd_type'
    UNION ALL SELECT 'lookup_code', concat_ws('|', 'prd_type', code_id), reason FROM product_types
    UNION ALL SELECT 'app_user', usr_id::VARCHAR, reason FROM users
    UNION ALL SELECT 'shop', shop_id::VARCHAR, reason FROM shops
    UNION ALL SELECT 'product', prd_id::VARCHAR, reason FROM products
    UNION ALL SELECT 'ord_hdr', ord_id::VARCHAR, reason FROM orders
    UNION ALL SELECT 'ord_dtl', concat_ws('|', ord_id, seq), reason FROM lines
    UNION ALL SELECT 'campaign', cmp_id::VARCHAR, reason FROM campaigns
    UNION ALL SELECT 'cmp_prd', concat_ws('|', cmp_id, prd_id), reason FROM listings
)
WHERE reason IS NOT NULL
