-- The fields and the verdict of every raw deal, which has no seq, and of every exported version.
-- uses: valid_stages
WITH records AS (
    -- Amounts are put in quotes, because DuckDB would read them through a double.
    SELECT *, CASE WHEN json_valid(payload) THEN regexp_replace(
        payload, '("(?:total_price|amount)"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g')::JSON END AS r
    FROM (SELECT id, payload FROM raw_deals
        UNION ALL BY NAME SELECT DISTINCT deal_id AS id, payload, seq, received_at FROM deal_export)
), texts AS (
    SELECT *, r ->> '$.name' AS name, r ->> '$.status' AS status,
        coalesce(r ->> '$.pipeline_id', r ->> '$.deal_pipeline.id') AS pipeline_id,
        coalesce(r ->> '$.stage_id', r ->> '$.deal_stage.id') AS stage_id,
        coalesce(pipeline_id, r ->> '$.pipeline.id') AS any_pipeline_id,
        coalesce(stage_id, r ->> '$.deal_stage_id') AS any_stage_id,
        coalesce(r ->> '$.owner_id', r ->> '$.user_id', r ->> '$.user.id', r ->> '$.owner.id')
            AS owner_id,
        r ->> '$.source_id' AS source_id,
        r ->> '$.campaign_id' AS campaign_id,
        r ->> '$.organization_id' AS organization_id,
        r ->> '$.contact_ids[*]' AS contact_ids,
        r ->> '$.product_ids[*]' AS product_ids,
        nullif(r ->> '$.created_at', '') AS created_text,
        nullif(r ->> '$.updated_at', '') AS updated_text,
        nullif(coalesce(r ->> '$.closed_at', r ->> '$.win_time'), '') AS won_text,
        nullif(coalesce(r ->> '$.total_price', r ->> '$.amount'), '') AS amount_text
    FROM records
), typed AS (
    SELECT *,
        [CASE
            WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
                THEN try_cast(t AS TIMESTAMPTZ)
            WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
                THEN timezone('UTC', try_cast(t AS TIMESTAMP))
        END FOR t IN [created_text, updated_text, won_text]] AS times,
        try_cast(regexp_extract(amount_text, '^[\d.eE+-]+$') AS DECIMAL(38, 6)) AS amount
    FROM texts
)
SELECT typed.* EXCLUDE (times), times[1] AS created_at, times[2] AS updated_at, times[3] AS won_at,
    list_count(times) + list_count([amount])
        = list_count([created_text, updated_text, won_text, amount_text]) AS is_readable,
    CASE
        WHEN typed.pipeline_id IS NULL THEN 'no_pipeline_id'
        WHEN stage_id IS NULL THEN 'no_stage_id'
        WHEN created_text IS NULL THEN 'no_created_at'
        WHEN updated_text IS NULL THEN 'no_updated_at'
        WHEN stages.id IS NULL THEN 'unknown_stage'
        WHEN stages.pipeline_id != typed.pipeline_id THEN 'stage_mismatch'
    END AS rejection
FROM typed
LEFT JOIN valid_stages AS stages ON stages.id = stage_id
