-- The valid messages as events, with their 10-minute window, month and cycle id.
SELECT message_id, message_ms, fields[1] AS id, fields[2] AS event_name, fields[3] AS workflow_name,
       fields[4] AS user_name, fields[5] AS subscription_id, fields[6] AS correlation_id, timestamp_ms,
       fields[2] IN (SELECT event_name FROM billable_names) AS billable,
       timestamp_ms - (timestamp_ms % 600000 + 600000) % 600000 AS window_ms,
       coalesce(message_ms >= window_ms + 1200000, false) AS late,
       CAST(date_trunc('month', epoch_ms(timestamp_ms)) AS TIMESTAMP) AS month_start,
       strftime(month_start, '%m-%Y') AS billing_month,
       strftime(epoch_ms(window_ms), '%Y-%m-%d %H:%M:%S.%g') || billing_month AS billing_cycle_id
FROM split_messages
WHERE timestamp_ms IS NOT NULL
