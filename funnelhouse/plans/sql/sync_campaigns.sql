-- uses: merged_records
SELECT id, name, synced_at FROM merged_records WHERE resource = 'campaigns'
