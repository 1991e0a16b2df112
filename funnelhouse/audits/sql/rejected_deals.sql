-- uses: deal_records
SELECT id, rejection AS reason, pipeline_id, stage_id,
    id IN (SELECT id FROM stored_deals) AS has_stored_row
FROM deal_records
WHERE seq IS NULL AND rejection IS NOT NULL
