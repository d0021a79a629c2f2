SELECT subscription_id AS SubscriptionId, event_name AS EventName, workflow_name AS WorkflowName,
       CAST(1050 * count(*) AS DOUBLE) AS Cost, string_agg(id, ',' ORDER BY id) AS Ids,
       strftime(greatest(if(usage_date >= this_turn, this_turn, last_turn), DATE '0001-01-01'),
                '%Y-%m-%d %H:%M:%S.%g') AS WindowStart,
       cycle_day
FROM (SELECT *, CAST(coalesce(first_day, 1) AS INTEGER) AS cycle_day,
             least(CAST(month_start AS DATE) + (cycle_day - 1), last_day(month_start)) AS this_turn,
             least(CAST(month_start - INTERVAL 1 MONTH AS DATE) + (cycle_day - 1), CAST(month_start AS DATE) - 1)
               AS last_turn
      FROM archived_events
      LEFT JOIN (SELECT subscription_id, day(epoch_ms(min(valid_from_ms))) AS first_day
                 FROM unit_prices
                 WHERE valid_from_ms BETWEEN -62135596800000 AND 253402300799999
                 GROUP BY subscription_id) USING (subscription_id)
      WHERE billable)
GROUP BY ALL
