-- The finished price of each key that takes effect last.
SELECT subscription_id, event_name, workflow_name, unit_cost AS agreed_price
FROM unit_prices
WHERE unit_cost IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subscription_id, event_name, workflow_name
                           ORDER BY valid_from_ms DESC, price_id DESC) = 1
