SELECT billing_cycle_id, subscription_id, event_name, workflow_name, cost IS NOT NULL AS found, cost, ids
FROM (SELECT DISTINCT billing_cycle_id, subscription_id, event_name, workflow_name FROM streamed_events WHERE billable)
LEFT JOIN billing_store USING (billing_cycle_id, subscription_id, event_name, workflow_name)
