SELECT subscription_id, event_name, workflow_name, count(*) AS event_count,
       CAST(sum(count(*)) OVER () AS BIGINT) AS total_events
FROM archived_events
WHERE billable
GROUP BY 1, 2, 3
QUALIFY event_count * 1000 >= total_events
