SELECT aoi_id, scene_id, patch_row, patch_col, y::INT AS y, x::INT AS x, green, red, nir, moisture
FROM patch_positions
WHERE in_image
