WITH records AS (
  SELECT window_minutes, count(id) AS events, strlen(string_agg(id, ',')) AS ids_bytes
  FROM (SELECT unnest([1, 2, 5, 10, 30, 60]) AS window_minutes)
  LEFT JOIN archived_events ON billable
  GROUP BY window_minutes, floor(timestamp_ms / (window_minutes * 60000)),
           subscription_id, event_name, workflow_name)
SELECT window_minutes, count(*) FILTER (events > 0) AS record_count, max(events) AS max_events,
       coalesce(max(ids_bytes), 0) AS max_ids_bytes, CAST(1050 * sum(events) AS DOUBLE) AS cost
FROM records
GROUP BY ALL
