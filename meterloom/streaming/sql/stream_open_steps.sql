SELECT subscription_id, correlation_id, step, count(*) FILTER (event_name = step || 'Started') AS started_count,
       count(*) FILTER (event_name = step || 'Ended') AS ended_count, max(timestamp_ms) AS last_ms
FROM (SELECT DISTINCT * EXCLUDE (message_id, message_ms, late) FROM streamed_events)
JOIN billable_names USING (event_name)
WHERE step IS NOT NULL AND correlation_id <> ''
GROUP BY 1, 2, 3
HAVING started_count <> ended_count
