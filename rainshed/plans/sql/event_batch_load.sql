SELECT post_id, IF(count(*) FILTER (reason != 'ok') = 0, 'created', 'rejected') AS status,
       arg_min(reason, event_no) FILTER (reason != 'ok') AS first_fault, count(*) FILTER (event_no > 0) AS n_events,
       count(*) FILTER (event_no > 0 AND reason != 'ok') AS n_invalid, IF(status = 'created', n_events, 0) AS n_inserted
FROM (SELECT DISTINCT post_id FROM event_posts) LEFT JOIN event_validation USING (post_id)
GROUP BY post_id
