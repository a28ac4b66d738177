-- Messages paired with every queue bound to their exact routing key.
SELECT m.msg_id, b.queue FROM topic_messages m JOIN queue_bindings b ON m.routing_key = b.routing_key
