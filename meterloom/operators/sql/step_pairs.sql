-- The nth start of each step of a run beside its nth end.
WITH numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY subscription_id, correlation_id, event_name
                                    ORDER BY timestamp_ms) AS INTEGER) AS pair_no
  FROM (SELECT DISTINCT subscription_id, correlation_id, step, event_name, id, timestamp_ms
        FROM archived_events JOIN billable_names USING (event_name)
        WHERE step IS NOT NULL AND correlation_id <> ''))
SELECT subscription_id, correlation_id, step, pair_no,
       starts.timestamp_ms AS started_ms, ends.timestamp_ms AS ended_ms
FROM (FROM numbered WHERE event_name = step || 'Started') AS starts
FULL JOIN (FROM numbered WHERE event_name = step || 'Ended') AS ends
  USING (subscription_id, correlation_id, step, pair_no)
