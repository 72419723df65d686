SELECT aoi_id, y::INT AS y, x::INT AS x, count(*) AS n_seen, count(*) FILTER (water) AS n_water,
       n_water / n_seen AS occurrence
FROM pixel_readings JOIN water_extent_events USING (aoi_id, scene_id)
WHERE seen
GROUP BY 1, 2, 3
