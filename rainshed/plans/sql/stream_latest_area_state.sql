SELECT aoi_id, label, event_date, post_id, amount, count(*) OVER product AS n_events
FROM labelled_events
WINDOW product AS (PARTITION BY aoi_id, label)
QUALIFY row_number() OVER (product ORDER BY event_date DESC, posted_at DESC, post_id DESC, event_no DESC) = 1
