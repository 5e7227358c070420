-- Values that cleaning fills, empties and alters, per column.
SELECT * FROM (
    SELECT 'shop', 'shop_name', count(*), 0, count(*) FILTER (trim(shop_name, ' ') = ''),
           count(*) FILTER (shop_name <> upper(nullif(trim(shop_name, ' '), ''))) FROM shop
    UNION ALL
    SELECT 'shop', 'rating_avg', count(*), count(*) FILTER (rating_avg IS NULL), 0,
           count(*) FILTER (rating_avg <> coalesce(rating_avg, 0)) FROM shop
    UNION ALL
    SELECT 'product', 'name', count(*), 0, count(*) FILTER (trim(name, ' ') = ''),
           count(*) FILTER (name <> upper(nullif(trim(name, ' '), ''))) FROM product
    UNION ALL
    SELECT 'product', 'description', count(*), 0, count(*) FILTER (trim(description, ' ') = ''),
           count(*) FILTER (description <> nullif(trim(description, ' '), '')) FROM product
    UNION ALL
    SELECT 'product', 'price', count(*), count(*) FILTER (price IS NULL), 0,
           count(*) FILTER (price <> greatest(price, 0)) FROM product
    UNION ALL
    SELECT 'product', 'stock', count(*), count(*) FILTER (stock IS NULL), 0,
           count(*) FILTER (stock <> greatest(stock, 0)) FROM product
    UNION ALL
    SELECT 'product', 'discount', count(*), count(*) FILTER (discount IS NULL), 0,
           count(*) FILTER (discount <> greatest(discount, 0)) FROM product
    UNION ALL
    SELECT 'campaign', 'name', count(*), 0, count(*) FILTER (trim(name, ' ') = ''),
           count(*) FILTER (name <> upper(nullif(trim(name, ' '), ''))) FROM campaign
    UNION ALL
    SELECT 'campaign', 'discount', count(*), count(*) FILTER (discount IS NULL), 0,
           count(*) FILTER (discount <> greatest(discount, 0)) FROM campaign
    UNION ALL
    SELECT 'ord_hdr', 'total_amount', count(*), count(*) FILTER (total_amount IS NULL), 0,
           count(*) FILTER (total_amount <> greatest(total_amount, 0)) FROM ord_hdr
    UNION ALL
    SELECT 'ord_hdr', 'total_discount', count(*), count(*) FILTER (total_discount IS NULL), 0,
           count(*) FILTER (total_discount <> greatest(total_discount, 0)) FROM ord_hdr
    UNION ALL
    SELECT 'ord_dtl', 'qty', count(*), count(*) FILTER (qty IS NULL), 0,
           count(*) FILTER (qty <> greatest(qty, 0)) FROM ord_dtl
    UNION ALL
    SELECT 'ord_dtl', 'unit_price', count(*), count(*) FILTER (unit_price IS NULL), 0,
           count(*) FILTER (unit_price <> greatest(unit_price, 0)) FROM ord_dtl
    UNION ALL
    SELECT 'ord_dtl', 'discount', count(*), count(*) FILTER (discount IS NULL), 0,
           count(*) FILTER (discount <> greatest(discount, 0)) FROM ord_dtl
    UNION ALL
    SELECT 'ord_dtl', 'comment_text', count(*), 0, count(*) FILTER (trim(comment_text, ' ') = ''),
           count(*) FILTER (comment_text <> nullif(trim(comment_text, ' '), '')) FROM ord_dtl
) impact(table_name, column_name, row_count, filled, emptied, altered)
