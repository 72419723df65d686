SELECT aoi_id, date_trunc('month', scene_date)::DATE AS month_start, scene_id, cloud_cover,
       count(*) OVER (PARTITION BY aoi_id, month_start) AS n_candidates
FROM scene_hits
WHERE collection_name IN ('sentinel-s2-l2a-cogs', 'landsat-c2l2-sr') AND cloud_cover BETWEEN 0 AND 100
  AND bbox.xmin <= xmin AND bbox.ymin <= ymin AND bbox.xmax >= xmax AND bbox.ymax >= ymax
QUALIFY row_number() OVER (PARTITION BY aoi_id, month_start ORDER BY cloud_cover, acquired_at, scene_id) = 1
