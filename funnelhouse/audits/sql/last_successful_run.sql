-- uses: logged_runs
SELECT source, max(run_at) FILTER (is_ok) AS last_ok_at,
    date_trunc('second', last_ok_at - INTERVAL 1 HOUR) AS fetch_since,
    count(*) FILTER (NOT is_ok AND next_ok_at IS NULL) AS failed_since
FROM logged_runs
GROUP BY source
