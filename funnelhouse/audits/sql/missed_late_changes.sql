-- uses: export_versions
SELECT seq, deal_id, received_at, updated_at,
    date_trunc('second', last_synced_at - INTERVAL 1 HOUR) AS fetch_since, is_current
FROM export_versions
ASOF JOIN (SELECT DISTINCT last_synced_at FROM sync_log WHERE source = 'worker' AND status = 'ok')
    ON received_at > last_synced_at
WHERE status = 'won' AND updated_at < fetch_since
