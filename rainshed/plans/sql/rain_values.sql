-- The observed grid without repeats, and with null for missing values.
SELECT DISTINCT cell_id, tile_id, obs_date, date_trunc('month', obs_date)::DATE AS month_start,
       IF(isfinite(precip), precip, NULL) AS precip, published_at
FROM rain_grid
