-- uses: export_versions
SELECT strftime(first_day, '%Y-%m') AS month, any_pipeline_id AS pipeline_id,
    count(*) AS open_count, sum(amount) AS open_amount
FROM (
    SELECT *
    FROM (
        SELECT deal_id, seq, updated_at, status, any_pipeline_id, amount,
            unnest(generate_series(DATE '2023-07-01', DATE '2025-06-01', INTERVAL 1 MONTH))
                AS first_day
        FROM export_versions
    )
    WHERE timezone('UTC', updated_at) < first_day + INTERVAL 1 MONTH
    QUALIFY 1 = row_number() OVER (PARTITION BY deal_id, first_day
        ORDER BY updated_at DESC, seq DESC)
)
WHERE status = 'ongoing'
GROUP BY ALL
