-- The deal metrics of three facts: the stored one, a backfilled one and a streamed one.
-- uses: stored_records, valid_stages, good_deal_rows, first_run_versions, stream_normalize_deals
WITH facts AS (
    SELECT 'stored' AS fact, * FROM stored_deals
    UNION ALL BY NAME SELECT 'streamed' AS fact, * FROM stream_normalize_deals
    UNION ALL BY NAME SELECT 'backfilled' AS fact, * FROM good_deal_rows
    WHERE seq IN (SELECT seq FROM first_run_versions)
)
SELECT fact, facts.pipeline_id, stage_id, status,
    strftime(timezone('UTC', coalesce(won_at, created_at)), '%Y-%m') AS month,
    funnels.name AS pipeline_name, stages.name AS stage_name,
    count(*) AS deal_count, sum(amount) AS total_amount
FROM facts
LEFT JOIN stored_records AS funnels ON resource = 'pipelines' AND funnels.id = facts.pipeline_id
LEFT JOIN valid_stages AS stages ON stages.id = stage_id
GROUP BY ALL
