WITH parsed AS (
  SELECT *, try_strptime(billing_cycle_id[:23], '%Y-%m-%d %H:%M:%S.%g') AS window_start,
         coalesce(year(window_start) BETWEEN 1 AND 9999
                  AND strftime(window_start, '%Y-%m-%d %H:%M:%S.%g') = billing_cycle_id[:23]
                  AND regexp_full_match(billing_cycle_id[24:], '[0-9]{2}-[0-9]{4}'), false) AS well_formed
  FROM billing_store)
SELECT *
FROM (SELECT billing_cycle_id, subscription_id, event_name, workflow_name, unnest([
        CASE WHEN NOT well_formed THEN 'bad_cycle_id' END,
        CASE WHEN well_formed AND epoch_ms(window_start) % 600000 <> 0 THEN 'off_grid' END,
        CASE WHEN well_formed AND strftime(window_start, '%m-%Y') <> billing_cycle_id[24:] THEN 'wrong_month' END,
        CASE WHEN event_name NOT IN (SELECT event_name FROM billable_names) THEN 'not_billable' END,
        CASE WHEN subscription_id = '' OR workflow_name = '' THEN 'empty_key' END,
        CASE WHEN cost <> 1050 * len(string_split(ids, ',')) THEN 'wrong_cost' END]) AS broken_rule
      FROM parsed)
WHERE broken_rule IS NOT NULL
