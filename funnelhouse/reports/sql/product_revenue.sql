-- uses: normalize_products
SELECT products.id AS product_id, products.name AS product_name, count(deal_id) AS deal_count,
    count(*) FILTER (status = 'won') AS won_count,
    coalesce(sum(amount) FILTER (status = 'won'), 0) AS won_amount,
    coalesce(sum(amount::DOUBLE / pair_count) FILTER (status = 'won'), 0) AS allocated_amount
FROM normalize_products AS products
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY deal_id) AS pair_count
    FROM (SELECT DISTINCT * FROM stored_deal_products)
    JOIN stored_deals ON id = deal_id
    WHERE product_id IN (SELECT id FROM raw_products)
) ON product_id = products.id
GROUP BY 1, 2
