-- uses: metrics_by_fact
SELECT * EXCLUDE (fact) FROM metrics_by_fact WHERE fact = 'backfilled'
