-- uses: export_versions
WITH marked AS (
    SELECT deal_id, seq, updated_at, any_stage_id AS stage_id, status,
        [any_stage_id, status] IS DISTINCT FROM
            lag([any_stage_id, status]) OVER (PARTITION BY deal_id ORDER BY updated_at, seq)
            AS starts
    FROM export_versions
    WHERE updated_at IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (starts) OVER (PARTITION BY deal_id ORDER BY updated_at, seq) AS period_no
    FROM marked
)
SELECT deal_id, period_no, stage_id, status, min(updated_at) AS valid_from,
    lead(min(updated_at)) OVER (PARTITION BY deal_id ORDER BY period_no) AS valid_to,
    count(*) AS version_count
FROM numbered
GROUP BY deal_id, period_no, stage_id, status
