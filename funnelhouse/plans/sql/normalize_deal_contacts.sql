-- uses: deal_records
SELECT DISTINCT *
FROM (
    SELECT id AS deal_id, unnest(contact_ids) AS contact_id
    FROM deal_records
    WHERE seq IS NULL AND (rejection IS NULL OR id IN (SELECT id FROM stored_deals))
)
WHERE contact_id IN (SELECT id FROM raw_contacts)
