SELECT entry_id, logged_at, task_name, action FROM queue_entries
