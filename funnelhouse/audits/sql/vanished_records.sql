-- uses: listings, page_records, stored_records
SELECT resource, id, name, synced_at, run_at AS checked_at
FROM stored_records
JOIN (SELECT resource, scope, max(run_at) AS run_at FROM listings WHERE is_sound GROUP BY ALL)
    USING (resource)
ANTI JOIN page_records USING (run_at, resource, scope, id)
WHERE resource IN ('users', 'products', 'organizations', 'contacts') AND scope = 'all'
