-- All raw dimension rows once every landed run is merged in.
-- uses: page_records, stored_records
WITH funnels AS (
    SELECT run_at, id AS scope, max([shard, page_no, pos]) AS funnel_place
    FROM page_records
    WHERE resource = 'pipelines' AND scope = 'all'
    GROUP BY run_at, id
), arrivals AS (
    SELECT * FROM page_records WHERE scope = 'all' AND resource != 'pipeline_stages'
    UNION ALL BY NAME
    SELECT * FROM page_records JOIN funnels USING (run_at, scope) WHERE resource = 'pipeline_stages'
), winners AS (
    SELECT resource, id, payload::JSON AS record, record ->> '$.name' AS name, run_at AS synced_at,
        try_cast(record ->> '$.updated_at' AS TIMESTAMPTZ) AS updated_at, scope AS pipeline_id
    FROM arrivals
    QUALIFY 1 = row_number() OVER (PARTITION BY resource, id
        ORDER BY run_at DESC, funnel_place DESC, shard DESC, page_no DESC, pos DESC)
)
SELECT * FROM winners
UNION ALL BY NAME
SELECT * FROM stored_records ANTI JOIN winners USING (resource, id)
