WITH dated AS (
  SELECT subscription_id, billing_month AS utc_month,
         strftime(timezone('America/Chicago', timezone('UTC', epoch_ms(timestamp_ms))), '%m-%Y') AS local_month
  FROM archived_events WHERE billable)
SELECT subscription_id, billing_month, CAST(sum(utc_cost) AS DOUBLE) AS utc_cost,
       CAST(sum(local_cost) AS DOUBLE) AS local_cost
FROM (SELECT subscription_id, utc_month AS billing_month, 1050 AS utc_cost, 0 AS local_cost FROM dated
      UNION ALL
      SELECT subscription_id, local_month, 0, 1050 FROM dated)
GROUP BY ALL
