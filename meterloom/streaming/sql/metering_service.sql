SELECT billing_cycle_id, subscription_id, event_name, workflow_name, cost, ids FROM live_records
