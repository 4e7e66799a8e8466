SELECT msg_key, count(*) AS estimated_messages, (sum(count(*)) OVER ())::BIGINT AS total_messages
FROM tick_messages
WHERE msg_key IS NOT NULL
GROUP BY msg_key
QUALIFY 100 * estimated_messages >= total_messages
