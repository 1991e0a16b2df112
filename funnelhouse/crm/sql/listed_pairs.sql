-- The deals that each run listed under each stored product.
-- uses: page_records
SELECT DISTINCT run_at, id AS deal_id, scope AS product_id
FROM page_records
WHERE resource = 'deal_products' AND scope IN (SELECT id FROM raw_products)
