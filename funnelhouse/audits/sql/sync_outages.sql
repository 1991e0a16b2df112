-- uses: logged_runs
SELECT source, min(run_at) AS first_failed_at, max(run_at) AS last_failed_at,
    count(*) AS failed_count, previous_ok_at AS watermark, next_ok_at AS recovered_at
FROM logged_runs
WHERE NOT is_ok
GROUP BY ALL
