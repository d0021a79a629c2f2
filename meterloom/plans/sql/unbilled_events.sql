SELECT subscription_id, id, event_name, workflow_name, timestamp_ms, count(*) AS copies
FROM archived_events
ANTI JOIN stored_ids USING (subscription_id, id)
WHERE billable AND id <> ''
GROUP BY ALL
