-- uses: export_versions
SELECT seq, deal_id, updated_at,
    max(updated_at) OVER (PARTITION BY deal_id ORDER BY seq) AS newest_before, is_current
FROM export_versions
QUALIFY updated_at < newest_before
