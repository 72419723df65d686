SELECT task_path, min(logged_at) FILTER (action = 'tasked') AS created_at,
       count(*) FILTER (action = 'dispatched') AS n_dispatches, count(*) FILTER (action = 'responded') AS n_responses,
       (epoch_us(min(logged_at) FILTER (action = 'dispatched')) - epoch_us(created_at)) / 1e6 AS wait_seconds,
       last(status ORDER BY logged_at, entry_id) FILTER (action = 'responded') AS last_status,
       CASE WHEN last_status = 'OK' THEN 'succeeded' WHEN n_responses >= 2 THEN 'failed' ELSE 'open' END AS task_state
FROM queue_entries
WHERE action IN ('tasked', 'dispatched', 'responded')
GROUP BY task_path
