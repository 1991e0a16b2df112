-- uses: merged_records
SELECT id, name, nullif(record ->> '$.job_title', '') AS job_title, synced_at
FROM merged_records
WHERE resource = 'contacts'
