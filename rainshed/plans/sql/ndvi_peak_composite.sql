SELECT aoi_id, year(event_date)::INT AS event_year, y::INT AS y, x::INT AS x, count(*) OVER place AS n_values,
       ndvi AS peak_ndvi, scene_id, event_date AS peak_date
FROM pixel_readings p JOIN ndvi_events USING (aoi_id, scene_id)
WHERE ndvi IS NOT NULL
WINDOW place AS (PARTITION BY aoi_id, year(event_date), p.y, p.x)
QUALIFY row_number() OVER (place ORDER BY ndvi DESC, event_date, scene_id) = 1
