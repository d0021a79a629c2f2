SELECT subscription_id, workflow_name, correlation_id, min(timestamp_ms) AS first_ms,
       max(timestamp_ms) AS last_ms, count(*) AS event_count, count(*) FILTER (billable) AS billable_count,
       CAST(1050 * count(*) FILTER (billable) AS DOUBLE) AS cost
FROM archived_events
WHERE correlation_id <> ''
GROUP BY ALL
