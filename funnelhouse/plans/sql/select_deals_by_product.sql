-- uses: export_versions
SELECT DISTINCT *
FROM (
    SELECT unnest(product_ids) AS product_id, deal_id, status FROM export_versions WHERE is_current
)
WHERE product_id IN (SELECT id FROM raw_products)
