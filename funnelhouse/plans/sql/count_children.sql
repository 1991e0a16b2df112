-- uses: listings, page_records
WITH parents AS (
    SELECT run_at, 'pipeline_stages' AS resource, id AS scope
    FROM page_records
    WHERE resource = 'pipelines' AND scope = 'all'
    UNION
    SELECT unnest((SELECT list(DISTINCT run_at) FROM landed_pages)), 'deal_products', id
    FROM raw_products
), counts AS (
    SELECT run_at, resource, scope AS parent_id, false AS is_total, count(id) AS child_count
    FROM parents
    LEFT JOIN listings USING (run_at, resource, scope)
    LEFT JOIN page_records USING (run_at, resource, scope)
    WHERE is_sound IS NOT false
    GROUP BY run_at, resource, scope
)
SELECT * FROM counts
UNION ALL
SELECT run_at, resource, NULL, true, coalesce(sum(child_count), 0)::BIGINT
FROM (
    SELECT DISTINCT run_at, unnest(['pipeline_stages', 'deal_products']) AS resource
    FROM landed_pages
)
LEFT JOIN counts USING (run_at, resource)
GROUP BY run_at, resource
