-- The raw messages that are parsed.
SELECT message_id, line, message_ms FROM usage_messages
