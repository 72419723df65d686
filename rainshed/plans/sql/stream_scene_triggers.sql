SELECT aoi_id, scene_id, flow_name, scene_date, published_at
FROM scene_uses JOIN areas USING (aoi_id), (VALUES ('ndvi'), ('soil_moisture'), ('water')) flows (flow_name)
WHERE CASE flow_name WHEN 'ndvi' THEN suits_ndvi AND list_contains(labels, 'agricultural_area')
                     WHEN 'soil_moisture' THEN suits_moisture AND list_contains(labels, 'agricultural_area')
                     ELSE water_constellation IS NOT NULL AND list_contains(labels, 'waterbody') END
