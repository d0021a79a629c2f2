WITH active_days AS (
  SELECT subscription_id, month_start, usage_date, CAST(1050 * count(*) AS DOUBLE) AS cost
  FROM archived_events WHERE billable GROUP BY ALL),
all_days AS (
  SELECT subscription_id, month_start,
         CAST(month_start AS DATE) + CAST(unnest(range(day(last_day(month_start)))) AS INTEGER) AS usage_date
  FROM (SELECT DISTINCT subscription_id, month_start FROM active_days))
SELECT subscription_id, usage_date, coalesce(cost, 0) AS day_cost,
       sum(coalesce(cost, 0)) OVER (PARTITION BY subscription_id, month_start ORDER BY usage_date)
         AS month_to_date_cost
FROM all_days LEFT JOIN active_days USING (subscription_id, month_start, usage_date)
