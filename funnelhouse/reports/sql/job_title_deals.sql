-- uses: deal_records, normalize_contacts
WITH pairs AS (
    SELECT deal_id, contact_id, job_title, status, amount
    FROM (
        SELECT id AS deal_id, unnest(contact_ids) AS contact_id FROM deal_records WHERE seq IS NULL
    )
    JOIN stored_deals ON stored_deals.id = deal_id
    JOIN normalize_contacts ON normalize_contacts.id = contact_id
)
SELECT job_title,
    (SELECT count(DISTINCT contact_id) FROM pairs
        WHERE job_title IS NOT DISTINCT FROM deals.job_title)
        AS contact_count,
    count(*) AS deal_count, count(*) FILTER (status = 'won') AS won_count,
    coalesce(sum(amount) FILTER (status = 'won'), 0) AS won_amount
FROM (SELECT DISTINCT job_title, deal_id, status, amount FROM pairs) AS deals
GROUP BY job_title
