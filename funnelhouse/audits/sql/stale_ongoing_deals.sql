-- uses: listings, page_records, export_versions
WITH latest AS (
    SELECT max(run_at) FROM listings WHERE is_sound AND resource = 'deals' AND scope = 'ongoing'
), listed AS (
    SELECT id FROM page_records
    WHERE resource = 'deals' AND (scope = 'won' OR scope = 'ongoing' AND run_at = (FROM latest))
)
SELECT id, pipeline_id, owner_id, amount, (FROM latest) AS checked_at, export_status
FROM stored_deals
ANTI JOIN listed USING (id)
LEFT JOIN (SELECT id, status AS export_status FROM export_versions WHERE is_current) USING (id)
WHERE status = 'ongoing' AND (FROM latest) IS NOT NULL
