SELECT billing_month,
       CAST(row_number() OVER (PARTITION BY billing_month ORDER BY cost DESC, subscription_id) AS INTEGER) AS place,
       subscription_id, cost, cost / sum(cost) OVER (PARTITION BY billing_month) AS share
FROM (SELECT billing_month, subscription_id, CAST(1050 * count(*) AS DOUBLE) AS cost
      FROM archived_events WHERE billable GROUP BY ALL)
QUALIFY place <= 10
