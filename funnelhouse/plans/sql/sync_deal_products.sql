-- uses: listed_pairs
SELECT deal_id, product_id, run_at IS NOT NULL AS in_raw
FROM (
    SELECT deal_id, product_id FROM stored_deal_products
    UNION
    SELECT deal_id, product_id FROM listed_pairs WHERE deal_id IN (SELECT id FROM stored_deals)
)
LEFT JOIN (SELECT * FROM listed_pairs WHERE run_at = (SELECT max(run_at) FROM landed_pages))
    USING (deal_id, product_id)
