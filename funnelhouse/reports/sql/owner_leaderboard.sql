-- uses: stored_records
SELECT month,
    row_number() OVER (PARTITION BY month ORDER BY won_amount DESC, owner_id)::INTEGER AS place,
    owner_id, name AS owner_name, won_count, won_amount
FROM (
    SELECT strftime(timezone('UTC', won_at), '%Y-%m') AS month, owner_id,
        count(*) AS won_count, coalesce(sum(amount), 0) AS won_amount
    FROM stored_deals
    WHERE status = 'won' AND won_at IS NOT NULL AND owner_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN stored_records ON resource = 'users' AND id = owner_id
QUALIFY place <= 10
