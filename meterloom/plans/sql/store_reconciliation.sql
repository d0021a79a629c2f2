WITH expected AS (
  SELECT billing_cycle_id, subscription_id, event_name, workflow_name,
         CAST(1050 * count(*) AS DOUBLE) AS expected_cost, list(id ORDER BY id) AS expected_ids
  FROM archived_events WHERE billable GROUP BY ALL)
SELECT billing_cycle_id, subscription_id, event_name, workflow_name, expected_cost, cost AS stored_cost,
       CASE WHEN ids IS NULL THEN 'missing' WHEN expected_ids IS NULL THEN 'unexpected'
            WHEN list_sort(string_split(ids, ',')) <> expected_ids THEN 'ids_differ'
            WHEN cost <> expected_cost THEN 'cost_differs' ELSE 'match' END AS status
FROM expected
FULL JOIN billing_store USING (billing_cycle_id, subscription_id, event_name, workflow_name)
