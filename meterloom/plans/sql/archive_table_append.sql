SELECT id AS Id, event_name AS EventName, workflow_name AS WorkflowName, user_name AS UserName,
       subscription_id AS SubscriptionId, correlation_id AS CorrelationId,
       CAST(timestamp_ms AS VARCHAR) AS "Timestamp"
FROM (FROM metered_events UNION ALL BY NAME FROM streamed_events)
