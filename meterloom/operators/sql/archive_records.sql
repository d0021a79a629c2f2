-- The records of the archive's billable events.
SELECT billing_cycle_id, subscription_id, event_name, workflow_name, window_ms, billing_month,
       count(*) AS event_count, CAST(1050 * count(*) AS DOUBLE) AS cost, string_agg(id, ',' ORDER BY id) AS ids
FROM archived_events
WHERE billable
GROUP BY ALL
