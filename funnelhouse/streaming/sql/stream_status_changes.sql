-- uses: export_versions
SELECT seq, deal_id, received_at,
    lag(status) OVER by_arrival AS old_status, status AS new_status, amount
FROM export_versions
WINDOW by_arrival AS (PARTITION BY deal_id ORDER BY seq)
QUALIFY row_number() OVER by_arrival > 1 AND old_status IS DISTINCT FROM new_status
