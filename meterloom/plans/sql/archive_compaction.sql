SELECT CASE WHEN timestamp_ms BETWEEN -62135596800000 AND 253402300799999
            THEN CAST(epoch_ms(timestamp_ms) AS DATE) END AS event_date,
       CAST(sum(copies) AS BIGINT) AS rows_before, count(*) AS rows_after,
       min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms
FROM (SELECT *, count(*) AS copies FROM metered_events GROUP BY ALL)
GROUP BY 1
