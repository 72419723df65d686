SELECT aoi_id, scene_id, scene_date AS event_date, 'water_extents' AS label, water_constellation AS constellation,
       platform, seen_pixels, water_pixels
FROM scene_uses JOIN image_readings USING (aoi_id, scene_id)
WHERE water_constellation IS NOT NULL AND year(scene_date) BETWEEN 2020 AND 2021
