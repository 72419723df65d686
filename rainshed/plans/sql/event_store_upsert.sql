SELECT aoi_id, label, event_date, post_id, event_no, amount, count(*) OVER versions AS n_versions
FROM labelled_events
WINDOW versions AS (PARTITION BY aoi_id, label, event_date)
QUALIFY row_number() OVER (versions ORDER BY posted_at DESC, post_id DESC, event_no DESC) = 1
