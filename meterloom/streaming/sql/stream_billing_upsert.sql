SELECT billing_cycle_id, subscription_id, event_name, workflow_name, cost, ids FROM live_records
UNION ALL BY NAME
FROM billing_store ANTI JOIN live_records USING (billing_cycle_id, subscription_id, event_name, workflow_name)
