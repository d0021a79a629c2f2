-- The archive's events in years 1 to 9999, with their 10-minute window, day, month and cycle id.
SELECT *, event_name IN (SELECT event_name FROM billable_names) AS billable,
       timestamp_ms - (timestamp_ms % 600000 + 600000) % 600000 AS window_ms,
       CAST(epoch_ms(timestamp_ms) AS DATE) AS usage_date,
       CAST(date_trunc('month', epoch_ms(timestamp_ms)) AS TIMESTAMP) AS month_start,
       strftime(month_start, '%m-%Y') AS billing_month,
       strftime(epoch_ms(window_ms), '%Y-%m-%d %H:%M:%S.%g') || billing_month AS billing_cycle_id
FROM metered_events
WHERE timestamp_ms BETWEEN -62135596800000 AND 253402300799999
