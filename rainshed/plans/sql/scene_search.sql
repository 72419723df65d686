SELECT aoi_id, scene_id, scene_date, collection_name FROM scene_hits
