WITH uncharged AS (
  SELECT event_name, lower(regexp_replace(event_name, '[^A-Za-z0-9]', '', 'g')) AS skeleton,
         count(*) AS event_count, count(DISTINCT subscription_id) AS subscription_count
  FROM metered_events ANTI JOIN billable_names USING (event_name)
  GROUP BY ALL)
SELECT u.event_name, event_count, subscription_count, b.event_name AS likely_name,
       CAST(CASE WHEN b.event_name IS NULL THEN 0 ELSE 1050 * event_count END AS DOUBLE) AS missed_cost
FROM uncharged AS u
LEFT JOIN billable_names AS b ON levenshtein(skeleton, lower(b.event_name)) <= 2
QUALIFY row_number() OVER (PARTITION BY u.event_name
                           ORDER BY levenshtein(skeleton, lower(b.event_name)), b.event_name) = 1
