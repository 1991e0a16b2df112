-- The stored stages whose funnel is known.
-- uses: stored_records
SELECT id, pipeline_id, name
FROM stored_records
WHERE resource = 'pipeline_stages'
    AND pipeline_id IN (SELECT id FROM raw_lookups WHERE resource = 'pipelines')
