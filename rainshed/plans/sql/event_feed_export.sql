WITH feed AS (
    SELECT label, aoi_id, event_date, observed AS amount FROM precipitation_events
    UNION ALL SELECT label, aoi_id, event_date, mean_value FROM ndvi_events
    UNION ALL SELECT label, aoi_id, event_date, mean_value FROM soil_moisture_events
    UNION ALL SELECT label, aoi_id, event_date, water_pixels FROM water_extent_events
)
SELECT label, year(event_date)::INT AS event_year, count(*) AS n_events, count(DISTINCT aoi_id) AS n_areas,
       count(*) - count(amount) AS n_missing, min(amount) AS min_value, max(amount) AS max_value
FROM feed
GROUP BY ALL
