WITH votes AS (
    SELECT aoi_id, scene_id, patch_row, patch_col, y + down AS y, x + across AS x,
           avg(coalesce(green > nir, false)::INT) > 0.5 AS is_called
    FROM patch_positions, range(-1, 2) downs (down), range(-1, 2) acrosses (across)
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT aoi_id, scene_id, count(*) AS n_pixels, count(*) FILTER (is_called) AS water_pixels,
       count(*) FILTER (is_called != water) AS changed_pixels
FROM pixel_readings JOIN votes USING (aoi_id, scene_id, patch_row, patch_col, y, x)
GROUP BY ALL
