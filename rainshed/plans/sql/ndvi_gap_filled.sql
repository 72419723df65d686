WITH observed AS (
    SELECT aoi_id, event_date, sum(mean_value * n_pixels) / sum(n_pixels) AS value
    FROM ndvi_events WHERE n_pixels > 0 GROUP BY ALL
), calendar AS (
    SELECT aoi_id, unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS series_date
    FROM observed GROUP BY aoi_id
), bracketed AS (
    SELECT c.*, b.value AS earlier, a.value AS later, series_date - b.event_date AS elapsed,
           (a.event_date - b.event_date)::INT AS gap_days
    FROM calendar c
    ASOF JOIN observed b ON b.aoi_id = c.aoi_id AND series_date >= b.event_date
    ASOF JOIN observed a ON a.aoi_id = c.aoi_id AND series_date <= a.event_date
)
SELECT aoi_id, series_date, IF(gap_days = 0, earlier, earlier + (later - earlier) * elapsed / gap_days) AS ndvi, gap_days
FROM bracketed
WHERE day(series_date) IN (1, 11, 21) AND gap_days <= 90
