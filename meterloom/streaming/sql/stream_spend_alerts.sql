SELECT subscription_id, billing_month, threshold, min(message_ms) AS reached_ms
FROM (SELECT subscription_id, billing_month, message_ms,
             1050 * count(*) OVER (PARTITION BY subscription_id, billing_month ORDER BY message_ms) AS spent
      FROM streamed_events
      WHERE billable AND message_ms IS NOT NULL)
JOIN (SELECT CAST(unnest([10000, 100000, 1000000]) AS BIGINT) AS threshold) ON spent >= threshold
GROUP BY ALL
