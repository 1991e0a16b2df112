-- uses: listings, page_records
SELECT resource, id, payload ->> '$.name' AS name, run_at
FROM page_records
SEMI JOIN (SELECT resource, scope, max(run_at) AS run_at FROM listings WHERE is_sound GROUP BY ALL)
    USING (resource, scope, run_at)
WHERE scope = 'all' AND resource IN
    ('users', 'products', 'sources', 'campaigns', 'organizations', 'contacts', 'pipelines')
QUALIFY row_number() OVER (PARTITION BY resource, id ORDER BY [shard, page_no, pos] DESC) = 1
