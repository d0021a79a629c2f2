SELECT billing_cycle_id, subscription_id, event_name, workflow_name,
       CAST(1050 * count(*) AS DOUBLE) AS cost, string_agg(id, ',' ORDER BY id) AS ids
FROM (FROM archived_events
      UNION ALL BY NAME
      FROM streamed_events
      ANTI JOIN (SELECT * REPLACE (coalesce(user_name, '') AS user_name, coalesce(correlation_id, '') AS correlation_id)
                 FROM metered_events)
        USING (id, event_name, workflow_name, user_name, subscription_id, correlation_id, timestamp_ms)
      WHERE NOT late)
WHERE billable
GROUP BY ALL
