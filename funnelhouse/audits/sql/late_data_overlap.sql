-- uses: export_versions
SELECT overlap_hours, count(seq) AS missed_count
FROM (SELECT unnest([0, 1, 6, 24, 168, 720]) AS overlap_hours)
LEFT JOIN (
    SELECT seq, updated_at, last_synced_at
    FROM export_versions
    ASOF JOIN (SELECT last_synced_at FROM sync_log WHERE source = 'worker' AND status = 'ok')
        ON received_at > last_synced_at
    WHERE status = 'won'
) ON updated_at < date_trunc('second', last_synced_at - to_hours(overlap_hours))
GROUP BY overlap_hours
