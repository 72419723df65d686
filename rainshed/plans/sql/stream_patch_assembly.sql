WITH images AS (
    SELECT aoi_id, scene_id, count(DISTINCT (patch_row, patch_col)) AS n_patches,
           max(ceil(height / patch_size) * ceil(width / patch_size))::BIGINT AS n_expected,
           n_patches >= n_expected AS is_complete, max(fetched_at) AS last_fetched_at
    FROM scene_patches
    WHERE resolution_m = 10 AND least(patch_size, height, width) > 0
    GROUP BY aoi_id, scene_id
)
SELECT images.*, IF(is_complete, coalesce(water_pixels, 0), NULL) AS water_pixels
FROM images LEFT JOIN image_readings USING (aoi_id, scene_id)
