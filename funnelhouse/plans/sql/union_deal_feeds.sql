-- uses: listings, page_records
SELECT run_at, id AS deal_id, if(bool_or(scope = 'ongoing'), 'ongoing', 'won') AS scope,
    count(*) AS arrival_count
FROM page_records
WHERE resource = 'deals' AND scope IN ('won', 'ongoing') AND run_at NOT IN
    (SELECT run_at FROM listings WHERE resource = 'deals' AND scope = 'won' AND NOT is_sound)
GROUP BY run_at, id
