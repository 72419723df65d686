WITH pairs AS (
    SELECT aoi_id, scene_id, lag(scene_id) OVER passes AS previous_scene_id,
           (event_date - lag(event_date) OVER passes)::INT AS gap_days
    FROM water_extent_events JOIN scene_hits USING (aoi_id, scene_id)
    WHERE seen_pixels > 0
    WINDOW passes AS (PARTITION BY aoi_id, constellation ORDER BY acquired_at, scene_id)
), places AS (
    SELECT aoi_id, scene_id, y, x, bool_or(water) AS wet FROM pixel_readings WHERE seen GROUP BY ALL
)
SELECT p.*, count(old.wet) AS compared_pixels, count(*) FILTER (new.wet AND NOT old.wet) AS gained_pixels,
       count(*) FILTER (old.wet AND NOT new.wet) AS lost_pixels
FROM pairs p
JOIN places new ON new.aoi_id = p.aoi_id AND new.scene_id = p.scene_id
LEFT JOIN places old ON old.aoi_id = p.aoi_id AND old.scene_id = previous_scene_id AND old.y = new.y AND old.x = new.x
WHERE previous_scene_id IS NOT NULL
GROUP BY ALL
