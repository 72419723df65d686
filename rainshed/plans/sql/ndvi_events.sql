SELECT aoi_id, scene_id, scene_date AS event_date, 'ndvi' AS label,
       IF(contains(collection_name, 'sentinel-s2'), 'sentinel-2', platform) AS constellation,
       n_ndvi AS n_pixels, mean_ndvi AS mean_value
FROM scene_uses JOIN image_readings USING (aoi_id, scene_id)
WHERE suits_ndvi AND year(scene_date) BETWEEN 1981 AND 2021
