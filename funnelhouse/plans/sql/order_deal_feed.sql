-- uses: export_versions
SELECT status AS scope, place // 200 + 1 AS page_no, (place % 200)::INTEGER AS pos,
    deal_id, updated_at
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY status ORDER BY updated_at NULLS LAST, id) - 1 AS place
    FROM export_versions
    WHERE is_current AND status IN ('won', 'ongoing')
)
