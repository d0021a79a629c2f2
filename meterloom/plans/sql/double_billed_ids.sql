SELECT subscription_id, id, count(*) AS times_billed,
       count(DISTINCT (billing_cycle_id, event_name, workflow_name)) AS record_count,
       min(billing_cycle_id) AS first_cycle_id
FROM stored_ids
WHERE id <> ''
GROUP BY ALL
HAVING count(*) > 1
