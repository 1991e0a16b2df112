-- uses: listings, page_records
SELECT run_at, resource, scope, page_count,
    count(id) AS record_count, count(DISTINCT id) AS id_count
FROM listings
LEFT JOIN page_records USING (run_at, resource, scope)
WHERE is_sound AND resource NOT IN ('pipeline_stages', 'deal_products')
GROUP BY ALL
