-- Every landed listing, and whether all of its requests ended well.
-- uses: request_ends
SELECT run_at, resource, scope, count(reason) = 0 AS is_sound, sum(page_no)::BIGINT AS page_count
FROM request_ends
GROUP BY ALL
