-- The bridge between campaigns and products.
SELECT cmp_id, prd_id FROM cmp_prd
