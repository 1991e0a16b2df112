-- uses: merged_records
SELECT id, name, synced_at, updated_at FROM merged_records WHERE resource = 'products'
