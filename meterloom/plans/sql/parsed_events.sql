SELECT message_id, id, event_name, workflow_name, user_name, subscription_id, correlation_id, timestamp_ms,
       epoch_ms(timestamp_ms) AS event_time
FROM streamed_events
