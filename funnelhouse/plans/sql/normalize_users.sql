-- uses: stored_records
SELECT id, name,
    coalesce(record ->> '$.active', record ->> '$.is_active', '1') ~ '(?is)\s*([1ty]|on).*'
        AS is_active
FROM stored_records
WHERE resource = 'users'
