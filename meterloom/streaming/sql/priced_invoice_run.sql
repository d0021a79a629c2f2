SELECT subscription_id AS SubscriptionId, event_name AS EventName, workflow_name AS WorkflowName,
       sum(price) AS Cost, string_agg(id, ',' ORDER BY id) AS Ids,
       strftime(month_start, '%Y-%m-%d %H:%M:%S.%g') AS WindowStart,
       coalesce(sum(price) FILTER (NOT late), 0) AS live_cost
FROM (SELECT *, coalesce((SELECT first(unit_cost ORDER BY valid_from_ms DESC, price_id DESC)
                          FROM unit_prices AS p
                          WHERE p.subscription_id = e.subscription_id AND p.event_name = e.event_name
                            AND p.workflow_name = e.workflow_name AND p.valid_from_ms <= e.window_ms
                            AND unit_cost IS NOT NULL), 1050) AS price
      FROM streamed_events AS e
      WHERE billable)
GROUP BY ALL
