WITH gaps AS (
  SELECT subscription_id, timestamp_ms AS silent_from_ms,
         lead(timestamp_ms) OVER (PARTITION BY subscription_id ORDER BY timestamp_ms) AS silent_until_ms
  FROM archived_events
  QUALIFY silent_until_ms - silent_from_ms >= 604800000)
SELECT subscription_id, silent_from_ms, silent_until_ms, count(*) AS events_before
FROM gaps JOIN archived_events USING (subscription_id)
WHERE silent_from_ms - timestamp_ms BETWEEN 0 AND 604799999
GROUP BY ALL
