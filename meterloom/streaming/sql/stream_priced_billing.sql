SELECT billing_cycle_id, subscription_id, event_name, workflow_name, event_count,
       coalesce(agreed_price, 1050) AS unit_cost, coalesce(agreed_price, 1050) * event_count AS cost
FROM live_records
LEFT JOIN newest_prices USING (subscription_id, event_name, workflow_name)
