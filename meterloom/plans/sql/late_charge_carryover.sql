SELECT subscription_id, billing_month AS usage_month, strftime(open_month, '%m-%Y') AS invoice_month,
       count(*) AS event_count, CAST(1050 * count(*) AS DOUBLE) AS cost
FROM (SELECT *, CASE WHEN message_ms BETWEEN -62135596800000 AND 253402300799999
                     THEN date_trunc('month', epoch_ms(message_ms) - INTERVAL 3 DAY) END AS open_month
      FROM streamed_events)
WHERE billable AND open_month > month_start
GROUP BY ALL
