-- uses: first_run_versions
SELECT deal_id, seq, won_at AS closed_at, amount FROM first_run_versions WHERE status = 'won'
