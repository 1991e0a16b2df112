-- uses: merged_records
SELECT id, name, coalesce(record ->> '$.order', '0')::INTEGER AS position, synced_at, updated_at
FROM merged_records
WHERE resource = 'pipelines'
