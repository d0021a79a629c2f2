SELECT lateness_minutes, count(*) FILTER (NOT dropped) AS billed_events,
       count(*) FILTER (dropped) AS dropped_events, CAST(1050 * count(*) FILTER (dropped) AS DOUBLE) AS lost_cost,
       count(DISTINCT (window_ms, subscription_id, event_name, workflow_name)) FILTER (dropped)
         AS affected_records
FROM (SELECT *, CASE WHEN billable
                     THEN coalesce(message_ms >= window_ms + 600000 + lateness_minutes * 60000, false)
                END AS dropped
      FROM (SELECT unnest([0, 1, 2, 5, 10, 30, 60]) AS lateness_minutes)
      LEFT JOIN streamed_events ON billable)
GROUP BY ALL
