WITH new_ids AS (
  SELECT billing_cycle_id, subscription_id, event_name, workflow_name, id FROM streamed_events WHERE billable)
SELECT billing_cycle_id, subscription_id, event_name, workflow_name,
       CAST(1050 * count(*) AS DOUBLE) AS cost, string_agg(id, ',' ORDER BY id) AS ids
FROM (FROM new_ids
      UNION ALL BY NAME
      FROM stored_ids SEMI JOIN new_ids USING (billing_cycle_id, subscription_id, event_name, workflow_name)
      WHERE id <> '')
GROUP BY ALL
UNION ALL BY NAME
FROM billing_store ANTI JOIN new_ids USING (billing_cycle_id, subscription_id, event_name, workflow_name)
