-- uses: logged_runs
SELECT source, timezone('UTC', run_at)::DATE AS run_date, count(*) AS run_count,
    count(*) FILTER (NOT is_ok) AS failed_count,
    max(epoch_us(run_at) - epoch_us(previous_ok_at)) FILTER (is_ok) // 1000000 AS max_gap_seconds
FROM logged_runs
GROUP BY ALL
