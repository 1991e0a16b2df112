SELECT source, max(last_synced_at) AS last_run_at,
    max(last_synced_at) FILTER (status = 'ok') AS watermark,
    coalesce(watermark < last_run_at, true) AS is_failing,
    (epoch_us(last_run_at) - epoch_us(watermark)) // 1000000 AS lag_seconds
FROM sync_log
GROUP BY source
