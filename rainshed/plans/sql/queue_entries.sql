-- The distinct entries of the task queue's log with their task, action and response status.
SELECT entry_id, logged_at, IF(json_type(doc, '$.task') = 'VARCHAR', doc ->> '$.task', NULL) AS task_path,
       string_split(task_path, '/')[-1] AS task_name,
       CASE WHEN task_path IS NULL THEN 'invalid' WHEN json_exists(doc, '$.taskCreationLog') THEN 'tasked'
            WHEN json_exists(doc, '$.attemptDispatchLog') THEN 'dispatched'
            WHEN json_exists(doc, '$.attemptResponseLog') THEN 'responded' ELSE 'unknown' END AS action,
       IF(json_type(doc, '$.attemptResponseLog.status') = 'VARCHAR', doc ->> '$.attemptResponseLog.status', NULL)
           AS status
FROM (SELECT DISTINCT entry_id, logged_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
      FROM task_logs WHERE log_name = 'task_operations_log')
