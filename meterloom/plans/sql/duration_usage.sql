SELECT subscription_id, strftime(month_start, '%m-%Y') AS billing_month, count(*) AS pair_count,
       CAST(sum(least(ended_ms, epoch_ms(month_start + INTERVAL 1 MONTH))
                - greatest(started_ms, epoch_ms(month_start))) AS BIGINT) AS duration_ms
FROM (SELECT *, unnest(list_distinct([date_trunc('month', epoch_ms(started_ms)),
                                      date_trunc('month', epoch_ms(ended_ms - 1))])) AS month_start
      FROM step_pairs
      WHERE step = 'ReservoirPropertyDistribution' AND ended_ms - started_ms BETWEEN 1 AND 86400000)
GROUP BY 1, 2
