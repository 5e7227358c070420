-- The next free id per table, and the next line number per order and campaign.
SELECT 'app_user' AS table_name, NULL::BIGINT AS parent_id, coalesce(max(usr_id), 0) + 1 AS next_id
FROM app_user
UNION ALL SELECT 'shop', NULL, coalesce(max(shop_id), 0) + 1 FROM shop
UNION ALL SELECT 'product', NULL, coalesce(max(prd_id), 0) + 1 FROM product
UNION ALL SELECT 'ord_hdr', NULL, coalesce(max(ord_id), 0) + 1 FROM ord_hdr
UNION ALL SELECT 'campaign', NULL, coalesce(max(cmp_id), 0) + 1 FROM campaign
UNION ALL
SELECT 'ord_dtl', ord_id, coalesce(max(seq), 0) + 1
FROM ord_hdr LEFT JOIN ord_dtl USING (ord_id) GROUP BY ord_id
UNION ALL
SELECT 'cmp_prd', cmp_id, coalesce(max(seq), 0) + 1
FROM campaign LEFT JOIN cmp_prd USING (cmp_id) GROUP BY cmp_id
