-- The page at which each request ends, with a reason if it ends badly.
-- uses: parsed_pages
WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY run_at, resource, scope, shard ORDER BY page_no) AS due
    FROM parsed_pages
    WHERE page_no >= 1
), stops AS (
    SELECT run_at, resource, scope, shard, page_no, reason, error
    FROM numbered
    WHERE page_no = due AND (is_final OR reason IS NOT NULL)
    UNION ALL
    SELECT run_at, resource, scope, shard, count(*) FILTER (page_no = due) + 1, 'missing_page', NULL
    FROM (SELECT DISTINCT run_at, resource, scope, shard FROM parsed_pages)
    LEFT JOIN numbered USING (run_at, resource, scope, shard)
    GROUP BY run_at, resource, scope, shard
)
SELECT * FROM stops
QUALIFY row_number() OVER (PARTITION BY run_at, resource, scope, shard ORDER BY page_no) = 1
