SELECT billing_cycle_id, subscription_id, event_name, workflow_name,
       len(string_split(ids, ',')) AS event_count, coalesce(agreed_price, 1050) AS unit_cost,
       billing_store.cost AS old_cost, unit_cost * event_count AS cost
FROM billing_store
LEFT JOIN newest_prices USING (subscription_id, event_name, workflow_name)
