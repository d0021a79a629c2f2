-- The records of the billable messages that came in time.
SELECT billing_cycle_id, subscription_id, event_name, workflow_name, count(*) AS event_count,
       CAST(1050 * count(*) AS DOUBLE) AS cost, string_agg(id, ',' ORDER BY id) AS ids
FROM streamed_events
WHERE billable AND NOT late
GROUP BY ALL
