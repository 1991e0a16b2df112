-- uses: export_versions
WITH aged AS (
    SELECT any_pipeline_id, strftime(created_at, '%Y-%m') AS cohort, horizon_days, status,
        (epoch_us(won_at) - epoch_us(created_at)) / 86400e6 AS days
    FROM export_versions, (VALUES (30), (90), (180), (366)) AS horizons(horizon_days)
    WHERE is_current AND created_at + to_days(horizon_days) <= TIMESTAMPTZ '2025-07-01 00:00:00Z'
)
SELECT any_pipeline_id AS pipeline_id, cohort, horizon_days, count(*) AS deal_count,
    count(*) FILTER (status = 'won' AND days BETWEEN 0 AND horizon_days) AS won_count,
    count(*) FILTER (status = 'lost' AND days BETWEEN 0 AND horizon_days) AS lost_count,
    won_count / deal_count AS win_rate,
    avg(days) FILTER (status = 'won' AND days BETWEEN 0 AND horizon_days) AS mean_days_to_win
FROM aged
GROUP BY any_pipeline_id, cohort, horizon_days
