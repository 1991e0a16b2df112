-- uses: deal_records
SELECT *
FROM (
    SELECT id, unnest(['pipeline_id', 'stage_id', 'owner_id']) AS key_name,
        unnest([raw.pipeline_id, raw.stage_id, raw.owner_id]) AS promoted_value,
        unnest([any_pipeline_id, any_stage_id, fields.owner_id]) AS payload_value
    FROM raw_deals AS raw
    JOIN deal_records AS fields USING (id)
    WHERE seq IS NULL
)
WHERE promoted_value IS DISTINCT FROM payload_value
