-- Each message with its trimmed fields and, if it is valid, its event time.
SELECT *,
       CASE WHEN regexp_full_match(fields[7], '[+-]?[0-9]+')
             AND TRY_CAST(fields[7] AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
            THEN TRY_CAST(fields[7] AS BIGINT) END AS timestamp_ms
FROM (SELECT *, [regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                 FOR field IN string_split(line, ',')[:8]] AS fields
      FROM messages)
