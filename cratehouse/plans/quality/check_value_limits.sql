-- Feed values too long or too large for their columns.
SELECT 'ord_dtl_entry' AS table_name, entry_id AS row_id, 'comment_text' AS column_name,
       'length' AS rule_name
FROM ord_dtl_entry WHERE strlen(comment_text) > 255
UNION SELECT 'ord_dtl_entry', entry_id, 'unit_price', 'range'
      FROM ord_dtl_entry WHERE abs(unit_price) >= 99999999.995
UNION SELECT 'ord_dtl_entry', entry_id, 'discount', 'range'
      FROM ord_dtl_entry WHERE abs(discount) >= 999.995
UNION SELECT 'ord_dtl_entry', entry_id, 'rating', 'range'
      FROM ord_dtl_entry WHERE abs(rating) >= 9.95
UNION SELECT 'catalog_edit', edit_id, 'name', 'length'
      FROM catalog_edit WHERE strlen(name) > 100
UNION SELECT 'catalog_edit', edit_id, 'description', 'length'
      FROM catalog_edit WHERE strlen(description) > 255
