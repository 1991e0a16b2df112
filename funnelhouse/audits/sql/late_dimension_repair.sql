-- uses: deal_records, stored_records, merged_records, sync_funnel_stages
WITH admitted_after AS (
    SELECT * FROM deal_records AS deals
    SEMI JOIN sync_funnel_stages AS stages
        ON stages.id = deals.stage_id AND stages.pipeline_id = deals.pipeline_id
    WHERE seq IS NULL AND created_text IS NOT NULL AND updated_text IS NOT NULL
), named AS (
    SELECT id AS deal_id,
        unnest(['owner_id', 'source_id', 'campaign_id', 'organization_id']) AS repair,
        unnest(['users', 'sources', 'campaigns', 'organizations']) AS resource,
        unnest([owner_id, source_id, campaign_id, organization_id]) AS id
    FROM admitted_after
    WHERE rejection IS NULL
)
SELECT deal_id, repair, id AS resolved_id
FROM named
SEMI JOIN merged_records USING (resource, id)
ANTI JOIN stored_records USING (resource, id)
UNION ALL
SELECT id, 'admitted', stage_id FROM admitted_after WHERE rejection IS NOT NULL
