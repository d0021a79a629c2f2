SELECT list_name, billing_month, subscription_id,
       CAST(1050 * count(*) FILTER (list_contains(listed, event_name)) AS DOUBLE) AS proposed_cost,
       CAST(1050 * count(*) FILTER (billable) AS DOUBLE) AS current_cost
FROM archived_events, (SELECT list_name, list(event_name) AS listed FROM billable_lists GROUP BY ALL)
GROUP BY ALL
