SELECT
    CASE grouping(source_id, campaign_id)
        WHEN 0 THEN 'campaign' WHEN 1 THEN 'source' ELSE 'total' END
        AS level,
    source_id, campaign_id, count(*) AS deal_count,
    count(*) FILTER (status = 'won') AS won_count,
    count(*) FILTER (status = 'ongoing') AS ongoing_count,
    coalesce(sum(amount) FILTER (status = 'won'), 0) AS won_amount,
    coalesce(sum(amount) FILTER (status = 'ongoing'), 0) AS ongoing_amount
FROM stored_deals
GROUP BY ROLLUP (source_id, campaign_id)
