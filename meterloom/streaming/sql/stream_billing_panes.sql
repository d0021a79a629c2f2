WITH RECURSIVE panes AS (
  SELECT window_ms, subscription_id, event_name, workflow_name, -1 AS pane_index,
         CAST(NULL AS BIGINT) AS fired_ms, count(*) AS events, list(message_ms ORDER BY message_ms) AS unreported
  FROM streamed_events
  WHERE billable AND message_ms IS NOT NULL AND NOT late
  GROUP BY window_ms, subscription_id, event_name, workflow_name
  UNION ALL
  SELECT window_ms, subscription_id, event_name, workflow_name, pane_index + 1, next_ms, events,
         [ms FOR ms IN unreported IF ms >= next_ms]
  FROM (SELECT *, least(unreported[1] + 120000,
                        window_ms + CASE WHEN unreported[1] < window_ms + 600000 THEN 600000 ELSE 1200000 END)
                    AS next_ms
        FROM panes
        WHERE len(unreported) > 0))
SELECT epoch_ms(window_ms) AS window_start, subscription_id, event_name, workflow_name, pane_index, fired_ms,
       CASE WHEN fired_ms < window_ms + 600000 THEN 'early' WHEN fired_ms = window_ms + 600000 THEN 'on_time'
            ELSE 'late' END AS timing,
       events - len(unreported) AS event_count, CAST(1050 * event_count AS DOUBLE) AS cost
FROM panes
WHERE pane_index >= 0
