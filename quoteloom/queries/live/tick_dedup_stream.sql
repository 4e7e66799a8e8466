SELECT seq, msg_key, received_at AT TIME ZONE 'UTC' AS received_at
FROM tick_messages
WHERE payload IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY payload)
