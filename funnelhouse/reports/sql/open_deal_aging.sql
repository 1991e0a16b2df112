SELECT pipeline_id, stage_id,
    list_max([bound FOR bound IN [0, 7, 30, 90, 366] IF bound <= idle_days]) AS idle_from_days,
    count(*) AS deal_count, sum(amount) AS total_amount, min(created_at) AS oldest_created_at
FROM (
    SELECT *, (epoch_us(max(updated_at) OVER ()) - epoch_us(updated_at)) // 86400000000 AS idle_days
    FROM stored_deals
)
WHERE status = 'ongoing'
GROUP BY 1, 2, 3
