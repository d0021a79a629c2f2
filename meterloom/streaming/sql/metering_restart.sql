SELECT 'archive' AS output_name, count(*) AS row_count, CAST(0 AS DOUBLE) AS cost FROM streamed_events
UNION ALL
SELECT 'rejects', count(*), 0 FROM split_messages WHERE timestamp_ms IS NULL
UNION ALL
SELECT 'store', count(*), coalesce(sum(cost), 0) FROM live_records
