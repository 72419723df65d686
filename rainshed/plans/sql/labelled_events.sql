-- The events of loaded posts, once per distinct label.
SELECT aoi_id, unnest(list_distinct(labels)) AS label, event_date, posted_at, post_id, event_no, amount
FROM event_validation
JOIN event_batch_load USING (post_id)
JOIN (SELECT DISTINCT post_id, posted_at FROM event_posts) USING (post_id)
WHERE status = 'created'
