-- uses: deal_records
SELECT id, synced_at, updated_at, status,
    keys[1] AS pipeline_id, keys[2] AS stage_id, keys[3] AS owner_id
FROM (
    SELECT id, updated_at, status, [
        coalesce(
            [value FOR value IN chain
                IF value::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}')][1],
            chain[-1]
        ) ->> '$'
        FOR chain IN [
            json_extract(r, ['$.pipeline_id', '$.deal_pipeline.id', '$.pipeline.id']),
            json_extract(r, ['$.stage_id', '$.deal_stage.id', '$.deal_stage_id']),
            json_extract(r, ['$.user_id', '$.user.id', '$.owner.id'])
        ]
    ] AS keys
    FROM deal_records
    WHERE seq IS NULL
)
JOIN (SELECT id, synced_at FROM raw_deals) USING (id)
