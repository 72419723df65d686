WITH vegetation AS (
    SELECT aoi_id, date_trunc('month', event_date)::DATE AS month_start, list(scene_id) AS ndvi_scenes,
           sum(mean_value * n_pixels) / nullif(sum(n_pixels), 0) AS ndvi
    FROM ndvi_events GROUP BY ALL
), soil AS (
    SELECT aoi_id, date_trunc('month', event_date)::DATE AS month_start, list(scene_id) AS soil_scenes,
           sum(mean_value * n_pixels) / nullif(sum(n_pixels), 0) AS soil_moisture
    FROM soil_moisture_events GROUP BY ALL
), water AS (
    SELECT aoi_id, date_trunc('month', event_date)::DATE AS month_start, list(scene_id) AS water_scenes,
           max(water_pixels) AS water_pixels
    FROM water_extent_events GROUP BY ALL
)
SELECT aoi_id, month_start, tp, spi, ndvi, soil_moisture, water_pixels,
       len(list_distinct(flatten([ndvi_scenes, soil_scenes, water_scenes]))) AS n_scenes
FROM observed_spi
FULL JOIN vegetation USING (aoi_id, month_start)
FULL JOIN soil USING (aoi_id, month_start)
FULL JOIN water USING (aoi_id, month_start)
