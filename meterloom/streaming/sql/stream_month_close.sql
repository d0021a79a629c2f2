SELECT billing_month, subscription_id, count(DISTINCT (event_name, workflow_name)) AS line_count,
       count(*) AS event_count, CAST(1050 * count(*) AS DOUBLE) AS cost
FROM (SELECT *, epoch_ms(month_start + INTERVAL 1 MONTH + INTERVAL 3 DAY) AS closes_ms FROM streamed_events)
WHERE billable AND (message_ms IS NULL OR message_ms < closes_ms)
  AND closes_ms <= (SELECT max(message_ms) FROM usage_messages)
GROUP BY ALL
