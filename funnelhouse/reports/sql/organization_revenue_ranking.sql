-- uses: stored_records
SELECT organization_id, name AS organization_name, won_count, won_amount, last_won_at,
    row_number() OVER by_revenue AS place,
    (sum(won_amount) OVER by_revenue)::DOUBLE / nullif(sum(won_amount) OVER (), 0)::DOUBLE
        AS running_share
FROM (
    SELECT organization_id, count(*) AS won_count, coalesce(sum(amount), 0) AS won_amount,
        max(won_at) AS last_won_at
    FROM stored_deals
    WHERE status = 'won' AND organization_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN stored_records ON resource = 'organizations' AND id = organization_id
WINDOW by_revenue AS (ORDER BY won_amount DESC, organization_id)
