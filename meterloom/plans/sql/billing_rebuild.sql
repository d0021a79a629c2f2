SELECT billing_cycle_id, subscription_id, event_name, workflow_name, epoch_ms(window_ms) AS window_start,
       billing_month, event_count, cost, ids
FROM archive_records
