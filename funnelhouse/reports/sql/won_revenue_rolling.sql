WITH wins AS (
    SELECT pipeline_id, date_trunc('month', timezone('UTC', won_at)) AS won_month, amount
    FROM stored_deals
    WHERE status = 'won' AND won_at IS NOT NULL
), calendar AS (
    SELECT pipeline_id, unnest(generate_series(
        min(won_month), (SELECT max(won_month) FROM wins), INTERVAL 1 MONTH)) AS first_day
    FROM wins
    GROUP BY pipeline_id
)
SELECT calendar.pipeline_id, strftime(first_day, '%Y-%m') AS month,
    count(*) FILTER (won_month = first_day) AS won_count,
    coalesce(sum(amount) FILTER (won_month = first_day), 0) AS won_amount,
    count(won_month) AS rolling_count, coalesce(sum(amount), 0) AS rolling_amount
FROM calendar
LEFT JOIN wins ON wins.pipeline_id = calendar.pipeline_id
    AND won_month BETWEEN first_day - INTERVAL 11 MONTH AND first_day
GROUP BY ALL
