SELECT billing_month,
       CASE WHEN subscription_id IS NULL THEN 'month' WHEN workflow_name IS NULL THEN 'subscription'
            WHEN event_name IS NULL THEN 'workflow' ELSE 'event' END AS line_level,
       subscription_id, workflow_name, event_name, count(*) AS event_count,
       CAST(1050 * count(*) AS DOUBLE) AS cost
FROM archived_events
WHERE billable
GROUP BY billing_month, ROLLUP (subscription_id, workflow_name, event_name)
