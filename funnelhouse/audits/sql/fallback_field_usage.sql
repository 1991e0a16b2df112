-- uses: export_versions
WITH chains AS (
    SELECT received_at, r,
        unnest(['pipeline_id', 'stage_id', 'owner_id', 'won_at', 'amount']) AS target,
        unnest([
            ['pipeline_id', 'deal_pipeline.id', 'pipeline.id'],
            ['stage_id', 'deal_stage.id', 'deal_stage_id'],
            ['owner_id', 'user_id', 'user.id', 'owner.id'],
            ['closed_at', 'win_time'],
            ['total_price', 'amount']
        ]) AS paths
    FROM export_versions
), found AS (
    SELECT *, [path FOR path IN paths IF json_extract_string(r, '$.' || path) IS NOT NULL] AS given,
        [path FOR path IN paths IF json_extract_string(r, '$.' || path) != ''] AS filled
    FROM chains
)
SELECT strftime(timezone('UTC', received_at), '%Y-%m') AS month, target,
    coalesce(given[1], 'none') AS field,
    count(*) AS version_count,
    count(*) FILTER (given[1] IS DISTINCT FROM filled[1]) AS empty_count,
    count(*) FILTER (given[1] != filled[1]) AS hidden_count
FROM found
GROUP BY ALL
