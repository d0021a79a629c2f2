-- Without batch_id, which depends on how the stream is cut.
SELECT subscription_id AS SubscriptionId, event_name AS EventName, workflow_name AS WorkflowName,
       cost AS Cost, ids AS Ids, billing_cycle_id[:23] AS WindowStart
FROM live_records
