-- The current versions that the worker's run on 1 July 2025 takes, given its watermark.
-- uses: first_run_versions, last_successful_run
SELECT first_run_versions.*
FROM first_run_versions
LEFT JOIN last_successful_run ON source = 'worker'
WHERE status = 'ongoing' OR fetch_since IS NULL OR updated_at >= fetch_since
