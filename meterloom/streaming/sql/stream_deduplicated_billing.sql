SELECT billing_cycle_id, subscription_id, event_name, workflow_name,
       CAST(1050 * count(*) AS DOUBLE) AS cost, string_agg(id, ',' ORDER BY id) AS ids
FROM (SELECT DISTINCT * EXCLUDE (message_id, message_ms) FROM streamed_events WHERE billable AND NOT late)
GROUP BY ALL
