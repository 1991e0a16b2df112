-- uses: normalize_deals
WITH new_values AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM normalize_deals)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
), old_values AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_deals)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
), differences AS (
    SELECT id, string_agg(column_name, ',' ORDER BY column_name) AS column_names
    FROM (FROM new_values EXCEPT FROM old_values)
    GROUP BY id
)
SELECT id, if(was.id IS NULL, 'insert', 'update') AS change,
    if(was.id IS NULL, NULL, column_names) AS changed_columns,
    was.status AS old_status, merged.status AS new_status,
    was.amount AS old_amount, merged.amount AS new_amount
FROM differences
JOIN normalize_deals AS merged USING (id)
LEFT JOIN stored_deals AS was USING (id)
