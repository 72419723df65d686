SELECT message_id, published_at, IF(reason = 'ok', 'accepted', 'dead_letter') AS route, reason, msg
FROM (SELECT DISTINCT message_id, published_at FROM push_messages WHERE attributes.type = 'model')
JOIN message_decode USING (message_id)
