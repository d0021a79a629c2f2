SELECT id, event_name, workflow_name, user_name, subscription_id, correlation_id, timestamp_ms
FROM streamed_events
EXCEPT
SELECT id, event_name, workflow_name, coalesce(user_name, ''), subscription_id, coalesce(correlation_id, ''),
       timestamp_ms
FROM metered_events
