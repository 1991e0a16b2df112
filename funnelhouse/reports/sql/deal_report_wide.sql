-- uses: stored_records, valid_stages
SELECT id, name, status, won_at, amount,
    (SELECT name FROM stored_records WHERE resource = 'pipelines' AND id = deals.pipeline_id)
        AS pipeline_name,
    (SELECT name FROM valid_stages WHERE id = stage_id) AS stage_name,
    (SELECT name FROM stored_records WHERE resource = 'users' AND id = owner_id) AS owner_name,
    (SELECT name FROM stored_records WHERE resource = 'sources' AND id = source_id) AS source_name,
    (SELECT name FROM stored_records WHERE resource = 'campaigns' AND id = campaign_id)
        AS campaign_name,
    (SELECT name FROM stored_records WHERE resource = 'organizations' AND id = organization_id)
        AS organization_name,
    (SELECT count(*) FROM stored_deal_products WHERE deal_id = id) AS product_count
FROM stored_deals AS deals
