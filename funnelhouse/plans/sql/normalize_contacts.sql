-- uses: stored_records
SELECT id, name, nullif(record ->> '$.job_title', '') AS job_title
FROM stored_records
WHERE resource = 'contacts'
