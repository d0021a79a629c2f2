WITH sources AS (
  FROM metered_events
  WHERE id <> ''
  QUALIFY row_number() OVER (PARTITION BY id, subscription_id, event_name, workflow_name
                             ORDER BY timestamp_ms, user_name NULLS LAST, correlation_id NULLS LAST) = 1)
SELECT billing_cycle_id, subscription_id, event_name, workflow_name, item_no, id,
       cost / entry_count AS amount, timestamp_ms, user_name, correlation_id
FROM stored_ids
LEFT JOIN sources USING (id, subscription_id, event_name, workflow_name)
