-- uses: logged_runs
SELECT source, run_at, is_ok, date_trunc('second', previous_ok_at - INTERVAL 1 HOUR) AS fetch_since,
    max(run_at) FILTER (is_ok) OVER (PARTITION BY source ORDER BY run_at) AS watermark_after
FROM logged_runs
