SELECT e.aoi_id, scene_id, event_date, mean_value,
       sum(tp) FILTER (event_date - obs_date <= 7) AS rain_7d, sum(tp) FILTER (event_date - obs_date <= 30) AS rain_30d,
       count(tp) FILTER (event_date - obs_date <= 30) AS n_days_30d,
       (min(event_date - obs_date) FILTER (round(tp, 6) >= 1))::INT AS days_since_wet
FROM soil_moisture_events e LEFT JOIN area_daily_rain r ON r.aoi_id = e.aoi_id AND obs_date < event_date
WHERE e.aoi_id IN (SELECT aoi_id FROM area_listing)
GROUP BY ALL
