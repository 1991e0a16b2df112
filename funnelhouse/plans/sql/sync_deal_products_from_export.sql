-- uses: select_deals_by_product
SELECT deal_id, product_id FROM stored_deal_products
UNION
SELECT deal_id, product_id FROM select_deals_by_product SEMI JOIN stored_deals ON id = deal_id
