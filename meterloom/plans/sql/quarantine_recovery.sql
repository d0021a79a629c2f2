SELECT message_id, fields[1] AS id, fields[2] AS event_name, fields[3] AS workflow_name,
       fields[4] AS user_name, fields[5] AS subscription_id, fields[6] AS correlation_id,
       epoch_ms(readable) AS timestamp_ms
FROM (SELECT message_id, fields, try_strptime(fields[8], '%Y-%m-%d %H:%M:%S.%g') AS readable
      FROM split_messages
      WHERE timestamp_ms IS NULL)
WHERE year(readable) BETWEEN 1 AND 9999 AND strftime(readable, '%Y-%m-%d %H:%M:%S.%g') = fields[8]
