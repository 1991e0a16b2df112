-- uses: export_versions
SELECT timezone('UTC', updated_at)::DATE AS activity_date, any_pipeline_id AS pipeline_id,
    count(*) AS version_count, count(DISTINCT deal_id) AS deal_count,
    count(*) FILTER (received_at > updated_at + INTERVAL 1 HOUR) AS late_count
FROM export_versions
WHERE updated_at IS NOT NULL
GROUP BY ALL
