-- The example view, owner_stage_metrics.
-- uses: stored_records, valid_stages, normalize_users
WITH totals AS (
    SELECT pipeline_id, stage_id, owner_id, count(*) AS deal_count,
        count(*) FILTER (status = 'won') AS won_count,
        coalesce(sum(amount) FILTER (status = 'won'), 0) AS won_amount,
        coalesce(sum(amount) FILTER (status = 'ongoing'), 0) AS ongoing_amount,
        sum((SELECT count(DISTINCT product_id) FROM stored_deal_products
            JOIN raw_products ON id = product_id
            WHERE deal_id = deals.id))::BIGINT AS product_line_count
    FROM stored_deals AS deals
    GROUP BY pipeline_id, stage_id, owner_id
), stages AS (
    SELECT id, name,
        coalesce(record ->> '$.order', record ->> '$.step_id', record ->> '$.index', '0')
            AS position
    FROM stored_records SEMI JOIN valid_stages USING (id)
    WHERE resource = 'pipeline_stages'
)
SELECT totals.*, funnels.name AS pipeline_name, stages.name AS stage_name,
    position::INTEGER AS stage_position, users.name AS owner_name, is_active AS owner_is_active
FROM totals
LEFT JOIN stored_records AS funnels ON resource = 'pipelines' AND funnels.id = totals.pipeline_id
LEFT JOIN stages ON stages.id = stage_id
LEFT JOIN normalize_users AS users ON users.id = owner_id
