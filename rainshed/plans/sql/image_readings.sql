-- Each image's means and counts.
SELECT aoi_id, scene_id, count(ndvi) AS n_ndvi, coalesce(avg(ndvi), 0) AS mean_ndvi,
       count(moisture) AS n_moisture, avg(moisture) AS mean_moisture,
       count(*) FILTER (seen) AS seen_pixels, count(*) FILTER (water) AS water_pixels
FROM pixel_readings
GROUP BY ALL
