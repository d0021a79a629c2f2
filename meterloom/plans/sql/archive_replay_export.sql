SELECT array_to_string(texts, ',') || ',' || timestamp_ms || ','
         || strftime(epoch_ms(timestamp_ms), '%Y-%m-%d %H:%M:%S.%g') AS line,
       timestamp_ms AS message_ms
FROM (SELECT [id, event_name, workflow_name, coalesce(user_name, ''), subscription_id,
              coalesce(correlation_id, '')] AS texts, timestamp_ms
      FROM archived_events)
WHERE NOT list_bool_or([regexp_matches(value, '[,\r\n]|^[\x00-\x20]|[\x00-\x20]$') FOR value IN texts])
