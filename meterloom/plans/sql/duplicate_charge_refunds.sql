SELECT billing_month, subscription_id, CAST(sum(copies) AS BIGINT) AS billed_events,
       count(*) AS distinct_events, CAST(1050 * sum(copies - 1) AS DOUBLE) AS refund
FROM (SELECT *, count(*) AS copies FROM archived_events WHERE billable GROUP BY ALL)
GROUP BY ALL
HAVING max(copies) > 1
