SELECT subscription_id AS SubscriptionId, event_name AS EventName, workflow_name AS WorkflowName,
       CAST(1050 * count(*) AS DOUBLE) AS Cost, string_agg(id, ',' ORDER BY id) AS Ids
FROM (SELECT *, (floor(message_ms / 120000) + 1) * 120000 AS window_end_ms FROM streamed_events)
WHERE message_ms >= -62135596800000
  AND window_end_ms <= (SELECT max(message_ms) FROM usage_messages WHERE message_ms <= 253402300799999)
GROUP BY subscription_id, event_name, workflow_name, month_start, window_end_ms
