WITH echoes AS (
    SELECT * EXCLUDE (backscatter), generate_subscripts(backscatter, 1) - 1 AS place, unnest(backscatter)::DOUBLE AS level
    FROM (SELECT DISTINCT * FROM radar_patches)
    WHERE resolution_m = 10 AND patch_size > 0 AND patch_row >= 0 AND patch_col >= 0
), placed AS (
    SELECT aoi_id, scene_id, level, (patch_row * patch_size + place // patch_size)::INT AS y,
           (patch_col * patch_size + place % patch_size)::INT AS x
    FROM echoes WHERE place < patch_size * patch_size AND y < height AND x < width AND isfinite(level)
)
SELECT aoi_id, scene_id, scene_date AS event_date, orbit_state, y, x, count(*) OVER history AS n_passes,
       IF(max(level) OVER history - min(level) OVER history >= 0.5,
          (level - min(level) OVER history) / (max(level) OVER history - min(level) OVER history),
          NULL) AS relative_moisture
FROM placed
JOIN scene_search USING (aoi_id, scene_id)
JOIN (SELECT DISTINCT scene_id, orbit_state FROM scenes) USING (scene_id)
WHERE collection_name = 'sentinel-1'
WINDOW history AS (PARTITION BY aoi_id, y, x, orbit_state)
