-- Every position of every distinct full-resolution patch, padding included.
WITH positions AS (
    SELECT aoi_id, scene_id, patch_row, patch_col, patch_size, height, width,
           unnest(range(patch_size::BIGINT * patch_size)) AS i,
           unnest(green)::INT AS green, unnest(red)::INT AS red, unnest(nir)::INT AS nir,
           unnest(moisture)::DOUBLE AS moisture, unnest(water_label) AS water_label
    FROM (SELECT DISTINCT ON (aoi_id, scene_id, patch_row, patch_col) *
          FROM scene_patches WHERE resolution_m = 10 AND patch_size > 0)
)
SELECT * REPLACE (IF(isfinite(moisture), moisture, NULL) AS moisture),
       patch_row::BIGINT * patch_size + i // patch_size AS y, patch_col::BIGINT * patch_size + i % patch_size AS x,
       y >= 0 AND y < height AND x >= 0 AND x < width AS in_image
FROM positions
WHERE i IS NOT NULL
