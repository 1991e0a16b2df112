-- uses: export_versions
SELECT
    CASE
        WHEN fact.id IS NULL THEN 'not_stored'
        WHEN crm.id IS NULL THEN 'not_exported'
        WHEN fact.status IS DISTINCT FROM crm.status THEN 'status_differs'
        WHEN fact.stage_id IS DISTINCT FROM any_stage_id THEN 'stage_differs'
        WHEN fact.amount IS DISTINCT FROM crm.amount THEN 'amount_differs'
        ELSE 'same'
    END AS verdict,
    crm.status AS export_status, count(*) AS deal_count,
    sum(fact.amount) AS stored_amount, sum(crm.amount) AS export_amount
FROM stored_deals AS fact
FULL JOIN (SELECT * FROM export_versions WHERE is_current) AS crm ON crm.id = fact.id
GROUP BY ALL
