-- uses: stored_records
SELECT id, name FROM stored_records WHERE resource = 'organizations'
