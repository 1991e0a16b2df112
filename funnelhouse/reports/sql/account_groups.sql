-- uses: deal_records
WITH RECURSIVE links AS (
    SELECT DISTINCT *
    FROM (
        SELECT organization_id, unnest(contact_ids) AS contact_id
        FROM deal_records
        WHERE seq IS NULL
    )
    WHERE organization_id IN (SELECT id FROM raw_organizations)
        AND contact_id IN (SELECT id FROM raw_contacts)
), reach (id, reached) AS (
    SELECT id, id FROM raw_organizations
    UNION
    SELECT id, far.organization_id
    FROM reach
    JOIN links AS near ON near.organization_id = reached
    JOIN links AS far USING (contact_id)
)
SELECT id AS organization_id, min(reached) AS group_id, count(*) AS group_size
FROM reach
GROUP BY id
