SELECT billing_month, subscription_id, coalesce(user_name, '') AS user_name, count(*) AS event_count,
       CAST(1050 * count(*) AS DOUBLE) AS cost,
       count(*) / sum(count(*)) OVER (PARTITION BY billing_month, subscription_id) AS share
FROM archived_events
WHERE billable
GROUP BY 1, 2, 3
