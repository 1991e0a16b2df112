-- uses: stored_records, valid_stages
WITH uses AS (
    SELECT unnest(['pipeline_id', 'owner_id', 'source_id', 'campaign_id', 'organization_id'])
            AS key_name,
        unnest(['pipelines', 'users', 'sources', 'campaigns', 'organizations']) AS resource,
        unnest([pipeline_id, owner_id, source_id, campaign_id, organization_id]) AS id
    FROM stored_deals
    UNION ALL SELECT 'stage_id', 'stages', stage_id FROM stored_deals
    UNION ALL SELECT 'placement', 'places', to_json([pipeline_id, stage_id])::VARCHAR
        FROM stored_deals
    UNION ALL SELECT 'deal_id', 'deals', deal_id FROM stored_deal_products
    UNION ALL SELECT 'product_id', 'products', product_id FROM stored_deal_products
), known AS (
    SELECT resource, id FROM stored_records
    UNION ALL SELECT 'stages', id FROM valid_stages
    UNION ALL SELECT 'places', to_json([pipeline_id, id])::VARCHAR FROM valid_stages
    UNION ALL SELECT 'deals', id FROM stored_deals
)
SELECT key_name, count(*) AS row_count, count(*) - count(known.id) AS broken_count,
    min(uses.id) FILTER (known.id IS NULL) AS first_broken_id
FROM uses
LEFT JOIN known USING (resource, id)
WHERE uses.id IS NOT NULL
GROUP BY key_name
