-- Messages routed to each bound queue, plus a null-queue row for messages no binding routes.
SELECT b.queue, CAST(COUNT(m.msg_id) AS BIGINT) AS messages
FROM queue_bindings b LEFT JOIN topic_messages m ON m.routing_key = b.routing_key
GROUP BY b.queue
UNION ALL
SELECT NULL AS queue, CAST(COUNT(*) AS BIGINT) AS messages
FROM topic_messages m
WHERE NOT EXISTS (SELECT 1 FROM queue_bindings b WHERE b.routing_key = m.routing_key)
