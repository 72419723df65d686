SELECT to_timestamp(floor(epoch(p.published_at) / 3600) * 3600) AS hour_start, count(*) AS n_deliveries,
       count(DISTINCT message_id) AS n_messages, count(DISTINCT message_id) FILTER (route = 'accepted') AS n_accepted,
       count(DISTINCT message_id) FILTER (route = 'dead_letter') AS n_dead_letter,
       count(DISTINCT message_id) FILTER (route IS NULL) AS n_ignored
FROM push_messages p LEFT JOIN message_intake_stream USING (message_id)
GROUP BY ALL
