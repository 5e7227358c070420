-- Each campaign with each of its products.
WITH keyed_product AS (SELECT *, row_number() OVER (ORDER BY prd_id) AS prd_key FROM product)
SELECT cmp_id, upper(replace(nullif(trim(campaign.name, ' '), ''), 'ß', 'SS')) AS cmp_name,
       greatest(campaign.discount, 0)::DECIMAL(12,2) AS cmp_discount, start_date, end_date,
       period_id, prd_key, prd_id,
       upper(replace(nullif(trim(keyed_product.name, ' '), ''), 'ß', 'SS')) AS prd_name,
       cat_id, prd_type_id
FROM cmp_prd JOIN campaign USING (cmp_id) JOIN keyed_product USING (prd_id)
