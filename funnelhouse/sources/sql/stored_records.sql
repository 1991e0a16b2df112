-- All stored raw dimension rows, by resource.
SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS record,
    record ->> '$.name' AS name
FROM (
    SELECT * FROM raw_lookups WHERE resource IN ('pipelines', 'sources', 'campaigns')
    UNION ALL BY NAME SELECT 'users' AS resource, * FROM raw_users
    UNION ALL BY NAME SELECT 'products' AS resource, * FROM raw_products
    UNION ALL BY NAME SELECT 'organizations' AS resource, * FROM raw_organizations
    UNION ALL BY NAME SELECT 'contacts' AS resource, * FROM raw_contacts
    UNION ALL BY NAME SELECT 'pipeline_stages' AS resource, * FROM raw_stages
)
