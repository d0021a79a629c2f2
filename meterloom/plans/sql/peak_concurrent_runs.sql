WITH runs AS (
  SELECT subscription_id, min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms
  FROM archived_events WHERE correlation_id <> '' GROUP BY subscription_id, correlation_id),
levels AS (
  SELECT subscription_id, ms, count(*) OVER (PARTITION BY subscription_id) // 2 AS run_count,
         sum(change) OVER (PARTITION BY subscription_id ORDER BY ms) AS active
  FROM (SELECT subscription_id, unnest([first_ms, last_ms + 1]) AS ms, unnest([1, -1]) AS change FROM runs))
SELECT subscription_id, run_count, CAST(active AS BIGINT) AS peak_runs, ms AS peak_ms
FROM levels
QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY active DESC, ms) = 1
