-- uses: export_versions, good_deal_rows
WITH loaded AS (
    SELECT * FROM export_versions WHERE is_current AND is_readable AND status IN ('lost', 'paused')
), merged AS (
    SELECT * EXCLUDE (seq) FROM good_deal_rows SEMI JOIN loaded USING (seq)
), fact AS (
    SELECT merged.*, stored_deals.status AS previous_status, true AS refreshed
    FROM merged LEFT JOIN stored_deals USING (id)
    UNION ALL BY NAME
    SELECT *, status AS previous_status, false AS refreshed
    FROM stored_deals ANTI JOIN merged USING (id)
), raw AS (
    SELECT id, status FROM loaded UNION ALL SELECT id, status FROM raw_deals ANTI JOIN loaded USING (id)
)
SELECT fact.*, raw.status AS raw_status FROM fact LEFT JOIN raw USING (id)
