-- Values that must be unique but have several holders.
WITH holder(rule_name, key_text) AS (
    SELECT 'username', nullif(username, '') FROM app_user
    UNION ALL
    SELECT 'type_name', cat_id || '|' || nullif(name, '') FROM lookup_code WHERE kind = 'prd_type'
    UNION ALL
    SELECT 'shop_owner', usr_id::TEXT
    FROM (SELECT shop_id, usr_id FROM shop
          UNION SELECT shop_id, usr_id FROM catalog_edit WHERE entity = 'shop' AND NOT is_deleted)
    WHERE shop_id IS NOT NULL
    UNION ALL
    SELECT 'campaign_product', cmp_id || '|' || prd_id FROM cmp_prd
    UNION ALL
    SELECT 'campaign_product', cmp_id || '|' || prd_id FROM (SELECT DISTINCT * FROM cmp_prd_entry)
)
SELECT rule_name, key_text, count(*) AS holders
FROM holder
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
