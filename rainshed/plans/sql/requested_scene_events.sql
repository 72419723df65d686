SELECT run_id, scene_id, aoi_id, s.scene_date AS event_date,
       IF(flow_name = 'water', 'water_extents', flow_name) AS label,
       CASE WHEN flow_name = 'soil_moisture' THEN NULL WHEN contains(collection_name, 'sentinel-s2') THEN 'sentinel-2'
            WHEN flow_name = 'water' THEN 'landsat' ELSE platform END AS constellation,
       CASE flow_name WHEN 'ndvi' THEN mean_ndvi WHEN 'water' THEN water_pixels ELSE mean_moisture END AS amount
FROM requested_scene_search s
JOIN run_requests USING (run_id, aoi_id)
JOIN scene_hits USING (aoi_id, scene_id)
JOIN image_readings USING (aoi_id, scene_id)
