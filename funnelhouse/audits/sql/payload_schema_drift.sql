-- uses: page_records
WITH members AS (
    SELECT run_at, resource, unnest(json_keys(payload)) AS member_name,
        unnest(json_type(payload, '$.*')) AS kind
    FROM page_records
), counts AS (
    SELECT run_at, resource, member_name, CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type, count(*) AS record_count
    FROM members
    GROUP BY ALL
)
SELECT counts.*, record_count / all_records AS share,
    run_at > min(run_at) OVER (PARTITION BY resource)
        AND run_at = min(run_at) OVER (PARTITION BY resource, member_name, json_type) AS is_new
FROM counts
JOIN (SELECT run_at, resource, count(*) AS all_records FROM page_records GROUP BY ALL)
    USING (run_at, resource)
