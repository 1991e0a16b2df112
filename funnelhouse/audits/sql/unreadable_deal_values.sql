-- uses: export_versions
SELECT seq, column_name, deal_id, bad_value, rejection IS NULL AS would_fail
FROM (
    SELECT *, unnest(['created_at', 'updated_at', 'won_at', 'amount']) AS column_name,
        unnest([created_text, updated_text, won_text, amount_text]) AS bad_value,
        unnest([created_at IS NULL, updated_at IS NULL, won_at IS NULL, amount IS NULL]) AS is_null
    FROM export_versions
)
WHERE is_null AND bad_value IS NOT NULL
