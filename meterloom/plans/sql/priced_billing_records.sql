SELECT billing_cycle_id, r.subscription_id, r.event_name, r.workflow_name, event_count,
       coalesce(p.unit_cost, 1050) AS unit_cost, coalesce(p.unit_cost, 1050) * event_count AS cost
FROM archive_records AS r
LEFT JOIN unit_prices AS p
  ON p.subscription_id = r.subscription_id AND p.event_name = r.event_name
 AND p.workflow_name = r.workflow_name AND p.unit_cost IS NOT NULL AND p.valid_from_ms <= r.window_ms
QUALIFY row_number() OVER (PARTITION BY billing_cycle_id, r.subscription_id, r.event_name, r.workflow_name
                           ORDER BY valid_from_ms DESC, price_id DESC) = 1
