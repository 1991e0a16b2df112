-- One row per exported version, with its fields and its verdict.
-- uses: deal_records
SELECT *, id AS deal_id, seq = max(seq) OVER (PARTITION BY id) AS is_current
FROM deal_records
WHERE seq IS NOT NULL
