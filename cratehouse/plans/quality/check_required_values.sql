-- Required values that are null or empty.
SELECT 'app_user' AS table_name, usr_id AS row_id, 'username' AS column_name
FROM app_user WHERE username = ''
UNION SELECT 'app_user', usr_id, 'password' FROM app_user WHERE password = ''
UNION SELECT 'shop', shop_id, 'shop_name' FROM shop WHERE shop_name = ''
UNION SELECT 'product', prd_id, 'name' FROM product WHERE name = ''
UNION SELECT 'ord_dtl_entry', entry_id, 'ord_id' FROM ord_dtl_entry WHERE ord_id IS NULL
UNION SELECT 'ord_dtl_entry', entry_id, 'prd_id' FROM ord_dtl_entry WHERE prd_id IS NULL
UNION SELECT 'ord_dtl_entry', entry_id, 'shp_stat_id' FROM ord_dtl_entry WHERE shp_stat_id IS NULL
UNION SELECT 'cmp_prd_entry', entry_id, 'cmp_id' FROM cmp_prd_entry WHERE cmp_id IS NULL
UNION SELECT 'cmp_prd_entry', entry_id, 'prd_id' FROM cmp_prd_entry WHERE prd_id IS NULL
UNION SELECT 'catalog_edit', edit_id, 'shop_id' FROM catalog_edit
      WHERE entity = 'shop' AND shop_id IS NULL
UNION SELECT 'catalog_edit', edit_id, 'name' FROM catalog_edit
      WHERE entity = 'shop' AND NOT is_deleted AND nullif(name, '') IS NULL
UNION SELECT 'catalog_edit', edit_id, 'usr_id' FROM catalog_edit
      WHERE entity = 'shop' AND NOT is_deleted AND usr_id IS NULL
UNION SELECT 'catalog_edit', edit_id, 'prd_id' FROM catalog_edit
      WHERE entity = 'product' AND prd_id IS NULL
UNION SELECT 'catalog_edit', edit_id, 'name' FROM catalog_edit
      WHERE entity = 'product' AND NOT is_deleted AND nullif(name, '') IS NULL
UNION SELECT 'catalog_edit', edit_id, 'cat_id' FROM catalog_edit
      WHERE entity = 'product' AND NOT is_deleted AND cat_id IS NULL
UNION SELECT 'catalog_edit', edit_id, 'prd_type_id' FROM catalog_edit
      WHERE entity = 'product' AND NOT is_deleted AND prd_type_id IS NULL
UNION SELECT 'catalog_edit', edit_id, 'shop_id' FROM catalog_edit
      WHERE entity = 'product' AND NOT is_deleted AND shop_id IS NULL
UNION SELECT 'catalog_edit', edit_id, 'cmp_id' FROM catalog_edit
      WHERE entity = 'campaign' AND cmp_id IS NULL
UNION SELECT 'catalog_edit', edit_id, 'period_id' FROM catalog_edit
      WHERE entity = 'campaign' AND NOT is_deleted AND period_id IS NULL
