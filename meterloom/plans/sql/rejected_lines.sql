SELECT message_id, line,
       CASE WHEN len(string_split(rtrim(line, ','), ',')) >= 7 THEN 'bad_timestamp'
            ELSE 'too_few_fields' END AS reject_reason
FROM split_messages
WHERE timestamp_ms IS NULL
