SELECT *, CAST(sum(parse_errors) OVER (ORDER BY hour_start NULLS FIRST) AS BIGINT) AS errors_so_far
FROM (SELECT CASE WHEN message_ms BETWEEN -62135596800000 AND 253402300799999
                  THEN date_trunc('hour', epoch_ms(message_ms)) END AS hour_start,
             count(*) AS message_count, count(*) - count(timestamp_ms) AS parse_errors
      FROM split_messages
      GROUP BY 1)
