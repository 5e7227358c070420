-- Keys that come more than once.
WITH keyed(table_name, key_text) AS (
    SELECT 'lookup_code', kind || '|' || code_id FROM lookup_code
    UNION ALL SELECT 'app_user', usr_id::TEXT FROM app_user
    UNION ALL SELECT 'shop', shop_id::TEXT FROM shop
    UNION ALL SELECT 'product', prd_id::TEXT FROM product
    UNION ALL SELECT 'ord_hdr', ord_id::TEXT FROM ord_hdr
    UNION ALL SELECT 'ord_dtl', ord_id || '|' || seq FROM ord_dtl
    UNION ALL SELECT 'campaign', cmp_id::TEXT FROM campaign
    UNION ALL SELECT 'cmp_prd', cmp_id || '|' || seq FROM cmp_prd
    UNION ALL SELECT 'order_inbox', doc_id::TEXT FROM order_inbox
    UNION ALL SELECT 'ord_dtl_entry', entry_id::TEXT FROM ord_dtl_entry
    UNION ALL SELECT 'cmp_prd_entry', entry_id::TEXT FROM cmp_prd_entry
    UNION ALL SELECT 'catalog_edit', edit_id::TEXT FROM catalog_edit
    UNION ALL SELECT 'ord_dtl', ord_id || '|' || seq FROM (SELECT DISTINCT * FROM ord_dtl_entry)
)
SELECT table_name, key_text, count(*) AS copies
FROM keyed
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
