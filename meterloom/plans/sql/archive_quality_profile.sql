SELECT billing_month, field_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM (SELECT CASE WHEN timestamp_ms BETWEEN -62135596800000 AND 253402300799999
                  THEN strftime(epoch_ms(timestamp_ms), '%m-%Y') ELSE 'invalid' END AS billing_month,
             unnest(['id', 'event_name', 'workflow_name', 'user_name', 'subscription_id', 'correlation_id'])
               AS field_name,
             unnest([id, event_name, workflow_name, user_name, subscription_id, correlation_id]) AS value
      FROM metered_events)
GROUP BY ALL
