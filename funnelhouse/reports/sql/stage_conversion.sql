-- uses: deal_stage_history
SELECT here.stage_id AS from_stage_id, there.stage_id AS to_stage_id, there.status AS to_status,
    count(*) AS move_count, count(DISTINCT here.deal_id) AS deal_count,
    count(*) / sum(count(*)) OVER (PARTITION BY here.stage_id) AS share,
    avg(epoch_us(here.valid_to) - epoch_us(here.valid_from)) / 86400000000 AS mean_days
FROM deal_stage_history AS here
JOIN deal_stage_history AS there
    ON there.deal_id = here.deal_id AND there.period_no = here.period_no + 1
WHERE here.status = 'ongoing' AND here.stage_id IS NOT NULL
GROUP BY here.stage_id, there.stage_id, there.status
