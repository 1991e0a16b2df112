-- uses: listed_pairs
SELECT product_id, deal_id, min(run_at) AS first_run_at, max(run_at) AS last_run_at
FROM listed_pairs
GROUP BY ALL
