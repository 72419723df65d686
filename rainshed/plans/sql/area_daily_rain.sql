SELECT aoi_id, obs_date, sum(weight * precip) / sum(weight) FILTER (precip IS NOT NULL) AS tp, count(precip) AS n_cells
FROM area_cell_weights JOIN rain_values USING (cell_id)
WHERE grid_name = 'rain'
GROUP BY ALL
