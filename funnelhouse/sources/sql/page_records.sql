-- The records of sound listings.
-- uses: parsed_pages, request_ends, listings
SELECT * EXCLUDE (item), item ->> '$.id' AS id, item::VARCHAR AS payload
FROM (
    SELECT run_at, resource, scope, shard, pages.page_no,
        unnest(range(len(items)))::INTEGER AS pos, unnest(items) AS item
    FROM parsed_pages AS pages
    JOIN request_ends AS ends USING (run_at, resource, scope, shard)
    JOIN listings USING (run_at, resource, scope)
    WHERE is_sound AND pages.page_no BETWEEN 1 AND ends.page_no
)
WHERE id IS NOT NULL
