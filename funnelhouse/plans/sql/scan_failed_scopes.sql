-- uses: request_ends
SELECT *, resource NOT IN ('pipeline_stages', 'deal_products') AS ends_run
FROM request_ends
WHERE reason IS NOT NULL
