-- Each landed page once, with its records, whether it ends its request, and its fault.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM (SELECT DISTINCT * FROM landed_pages)
), pages AS (
    SELECT *, CASE json_type(document)
        WHEN 'ARRAY' THEN json_extract(document, '$[*]')
        WHEN 'OBJECT' THEN json_extract(document, '$.data[*]')
    END AS items
    FROM documents
)
SELECT run_at, resource, scope, shard, page_no, error, items,
    coalesce(json_extract(document, '$.links.next')::VARCHAR, 'null')
        IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}') AS is_final,
    CASE
        WHEN error IS NOT NULL THEN 'request_error'
        WHEN items IS NULL THEN 'bad_body'
        WHEN resource != 'deal_products'
            AND list_count([item ->> '$.id' FOR item IN items]) < len(items) THEN 'missing_id'
    END AS reason
FROM pages
