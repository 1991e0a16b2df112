-- One row per run, with the good runs before and after it.
SELECT *,
    max(run_at) FILTER (is_ok) OVER (by_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS previous_ok_at,
    min(run_at) FILTER (is_ok) OVER (by_time ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
        AS next_ok_at
FROM (
    SELECT source, last_synced_at AS run_at, bool_or(status = 'ok') AS is_ok
    FROM sync_log
    GROUP BY ALL
)
WINDOW by_time AS (PARTITION BY source ORDER BY run_at)
