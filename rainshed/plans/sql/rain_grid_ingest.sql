WITH raw AS (
    SELECT tile_id, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS n_raw FROM rain_grid GROUP BY ALL
)
SELECT tile_id, month_start, count(*) AS n_rows, count(DISTINCT cell_id) AS n_cells,
       count(DISTINCT obs_date) AS n_days, count(*) - count(precip) AS n_missing, max(n_raw) - count(*) AS n_repeats,
       avg(precip) AS mean_precip, max(precip) AS max_precip
FROM rain_values JOIN raw USING (tile_id, month_start)
GROUP BY tile_id, month_start
