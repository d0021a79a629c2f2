SELECT CASE WHEN regexp_full_match(right(billing_cycle_id, 7), '(0[1-9]|1[0-2])-[0-9]{4}')
            THEN right(billing_cycle_id, 7) ELSE 'invalid' END AS billing_month,
       subscription_id, count(*) AS record_count,
       CAST(sum(len(string_split(ids, ','))) AS BIGINT) AS event_count, sum(cost) AS cost
FROM billing_store
GROUP BY 1, 2
