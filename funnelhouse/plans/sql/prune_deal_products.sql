-- uses: listings, listed_pairs
WITH latest AS (
    SELECT scope AS product_id, max(run_at) AS run_at
    FROM listings
    WHERE is_sound AND resource = 'deal_products' AND scope IN (SELECT id FROM raw_products)
    GROUP BY scope
), new_bridge AS (
    SELECT deal_id, product_id FROM stored_deal_products ANTI JOIN latest USING (product_id)
    UNION
    SELECT deal_id, product_id FROM listed_pairs SEMI JOIN latest USING (product_id, run_at)
    WHERE deal_id IN (SELECT id FROM stored_deals)
)
SELECT deal_id, product_id, CASE
    WHEN old_bridge.deal_id IS NULL THEN 'added'
    WHEN new_bridge.deal_id IS NULL THEN 'removed'
    ELSE 'kept'
END AS change
FROM (SELECT DISTINCT * FROM stored_deal_products) AS old_bridge
FULL JOIN new_bridge USING (deal_id, product_id)
