-- uses: merged_records
SELECT id, pipeline_id, name,
    coalesce(record ->> '$.order', record ->> '$.step_id', record ->> '$.index', '0')::INTEGER
        AS position,
    synced_at
FROM merged_records
WHERE resource = 'pipeline_stages'
    AND pipeline_id IN (SELECT id FROM merged_records WHERE resource = 'pipelines')
