-- Rows and nulls per column of the six staged tables.
WITH filled AS (
    SELECT 'stg_shop' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM shop
    UNION ALL BY NAME
    SELECT 'stg_product' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM product
    UNION ALL BY NAME
    SELECT 'stg_orders' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM ord_hdr
    UNION ALL BY NAME
    SELECT 'stg_ord_dtl' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM ord_dtl
    UNION ALL BY NAME
    SELECT 'stg_campaign' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM campaign
    UNION ALL BY NAME
    SELECT 'stg_cmp_prd' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM cmp_prd
)
SELECT table_name, column_name, row_count, row_count - filled_count AS null_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count))
      INTO NAME column_name VALUE filled_count)
