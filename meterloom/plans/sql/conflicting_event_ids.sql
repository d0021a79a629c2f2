SELECT id, count(*) AS version_count, CAST(sum(copies) AS BIGINT) AS row_count,
       count(DISTINCT subscription_id) AS subscription_count,
       min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms
FROM (SELECT *, count(*) AS copies FROM metered_events WHERE id <> '' GROUP BY ALL)
GROUP BY id
HAVING count(*) > 1
