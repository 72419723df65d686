SELECT d.entry_id, d.task_name, d.logged_at AS dispatched_at, r.entry_id AS response_id,
       (epoch_us(r.logged_at) - epoch_us(d.logged_at)) / 1e6 AS run_seconds
FROM queue_entries d
LEFT JOIN queue_entries r ON r.action = 'responded' AND r.task_path = d.task_path
    AND epoch_us(r.logged_at) BETWEEN epoch_us(d.logged_at) AND epoch_us(d.logged_at) + 1800000000
WHERE d.action = 'dispatched'
QUALIFY row_number() OVER (PARTITION BY d.entry_id ORDER BY r.logged_at, r.entry_id) = 1
