SELECT id, epoch_ms(timestamp_ms) AS event_time, epoch_ms(window_ms) AS window_start, billing_month,
       billing_cycle_id,
       billing_cycle_id || ',' || subscription_id || ',' || event_name || ',' || workflow_name AS billing_key
FROM archived_events
WHERE billable
