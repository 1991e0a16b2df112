-- uses: last_successful_run
SELECT TIMESTAMPTZ '2025-07-01 00:00:00+00' AS run_at, resource, scope,
    if(resource = 'deals' AND scope = 'won', run_at - to_hours(366 * 24), NULL) AS closed_since,
    if(resource = 'deals' AND scope = 'won',
        (SELECT fetch_since FROM last_successful_run WHERE source = 'worker'), NULL)
        AS updated_since,
    if(resource = 'deals', 'updated_at', NULL) AS ascending_by,
    200 AS page_size
FROM (
    SELECT unnest(['users', 'products', 'sources', 'campaigns', 'organizations', 'contacts',
        'pipelines']) AS resource, 'all' AS scope
    UNION ALL SELECT 'deals', unnest(['won', 'ongoing'])
    UNION ALL SELECT 'pipeline_stages', id FROM raw_lookups WHERE resource = 'pipelines'
    UNION ALL SELECT 'deal_products', id FROM raw_products
)
