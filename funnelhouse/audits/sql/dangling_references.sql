-- uses: deal_records, stored_records
WITH deals AS (SELECT * FROM deal_records WHERE seq IS NULL),
named AS (
    SELECT id, 'owner' AS kind, 'users' AS resource, owner_id AS missing_id FROM deals
    UNION SELECT id, 'source', 'sources', source_id FROM deals
    UNION SELECT id, 'campaign', 'campaigns', campaign_id FROM deals
    UNION SELECT id, 'organization', 'organizations', organization_id FROM deals
    UNION SELECT id, 'contact', 'contacts', unnest(contact_ids) FROM deals
)
SELECT kind, missing_id, count(*) AS deal_count, min(id) AS first_deal_id
FROM named
ANTI JOIN stored_records AS known ON known.resource = named.resource AND known.id = missing_id
WHERE missing_id != ''
GROUP BY ALL
