SELECT aoi_id, scene_id, scene_date AS event_date, 'soil_moisture' AS label,
       n_moisture AS n_pixels, mean_moisture AS mean_value
FROM scene_uses JOIN image_readings USING (aoi_id, scene_id)
WHERE suits_moisture AND year(scene_date) BETWEEN 2016 AND 2021
