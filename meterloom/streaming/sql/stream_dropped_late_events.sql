SELECT message_id, id, subscription_id, event_name, workflow_name, epoch_ms(window_ms) AS window_start,
       window_ms + 1200000 AS deadline_ms, message_ms
FROM streamed_events
WHERE billable AND late
