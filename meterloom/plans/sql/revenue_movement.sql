WITH bills AS (
  SELECT subscription_id, month_start, CAST(1050 * count(*) AS DOUBLE) AS cost
  FROM archived_events WHERE billable GROUP BY ALL),
paired AS (
  SELECT subscription_id, month_start, coalesce(bills.cost, 0) AS cost, coalesce(earlier.cost, 0) AS previous_cost,
         min(month_start) OVER (PARTITION BY subscription_id) AS first_month
  FROM bills
  FULL JOIN (SELECT subscription_id, month_start + INTERVAL 1 MONTH AS month_start, cost FROM bills) AS earlier
    USING (subscription_id, month_start))
SELECT subscription_id, strftime(month_start, '%m-%Y') AS billing_month, cost, previous_cost,
       CASE WHEN cost = 0 THEN 'lost' WHEN month_start = first_month THEN 'new'
            WHEN previous_cost = 0 THEN 'returned' WHEN cost > previous_cost THEN 'grown'
            WHEN cost < previous_cost THEN 'shrunk' ELSE 'flat' END AS movement
FROM paired
WHERE month_start IN (SELECT month_start FROM bills)
