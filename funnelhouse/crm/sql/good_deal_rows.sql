-- The fact row that each admitted and readable raw deal or exported version gives.
-- uses: deal_records
SELECT id, name, status, pipeline_id, stage_id,
    (SELECT id FROM raw_users WHERE id = owner_id) AS owner_id,
    won_at, created_at, updated_at, amount,
    (SELECT id FROM raw_lookups WHERE id = source_id AND resource = 'sources') AS source_id,
    (SELECT id FROM raw_lookups WHERE id = campaign_id AND resource = 'campaigns') AS campaign_id,
    (SELECT id FROM raw_organizations WHERE id = organization_id) AS organization_id,
    seq
FROM deal_records
WHERE rejection IS NULL AND is_readable
