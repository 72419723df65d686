WITH planned AS (
    SELECT message_id, reason AS verdict, attempt_no::INT AS attempt_no,
           published_at + to_seconds([0, 10, 30, 70, 150][attempt_no]) AS due_at,
           make_timestamp(epoch_us(due_at)) AS in_utc
    FROM message_intake_stream, range(1, 6) AS attempts(attempt_no)
), made AS (
    SELECT *, IF(minute(in_utc) < IF(hour(in_utc) = 6, 10, 2), 'unavailable', verdict) AS reason FROM planned
)
SELECT message_id, attempt_no, due_at, reason,
       CASE WHEN reason = 'ok' THEN 'accepted' WHEN attempt_no = 5 THEN 'dead_letter' ELSE 'retry' END AS route
FROM made
QUALIFY attempt_no <= min(IF(reason = 'ok', attempt_no, 5)) OVER (PARTITION BY message_id)
