-- uses: incremental_versions
SELECT deal_id, status AS scope, seq, updated_at FROM incremental_versions
