WITH active_days AS (
  SELECT subscription_id, usage_date, CAST(1050 * count(*) AS DOUBLE) AS day_cost
  FROM archived_events WHERE billable GROUP BY ALL)
SELECT subscription_id, today.usage_date, today.day_cost, median(earlier.day_cost) AS usual_cost,
       CAST(count(*) AS INTEGER) AS baseline_days
FROM active_days AS today JOIN active_days AS earlier USING (subscription_id)
WHERE today.usage_date - earlier.usage_date BETWEEN 1 AND 28
GROUP BY 1, 2, 3
HAVING baseline_days >= 3 AND today.day_cost > 3 * usual_cost
