SELECT subscription_id AS SubscriptionId, event_name AS EventName, workflow_name AS WorkflowName,
       CAST(1050 * count(*) AS DOUBLE) AS Cost, string_agg(id, ',' ORDER BY id) AS Ids,
       strftime(month_start, '%Y-%m-%d %H:%M:%S.%g') AS WindowStart
FROM archived_events
WHERE billable
GROUP BY ALL
