SELECT subscription_id, count(timestamp_ms) AS archived_events, count(stored) AS stored_records,
       coalesce(sum(stored), 0) AS stored_cost, coalesce(sum(invoiced), 0) AS invoiced_cost
FROM (SELECT subscription_id, timestamp_ms FROM streamed_events
      UNION ALL BY NAME
      SELECT subscription_id, cost AS stored, cost AS invoiced FROM live_records
      UNION ALL BY NAME
      SELECT subscription_id, cost AS stored
      FROM billing_store ANTI JOIN live_records USING (billing_cycle_id, subscription_id, event_name, workflow_name))
GROUP BY subscription_id
