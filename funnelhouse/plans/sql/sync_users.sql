-- uses: merged_records
SELECT id, name,
    coalesce(record ->> '$.active', record ->> '$.is_active', '1') ~ '(?is)\s*([1ty]|on).*'
        AS is_active,
    synced_at, updated_at
FROM merged_records
WHERE resource = 'users'
