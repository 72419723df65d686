WITH covered AS (
    SELECT *, epoch_us(published_at) >= epoch_us(month_start + INTERVAL 1 MONTH + INTERVAL 9 DAY) AS late
    FROM area_cell_weights JOIN rain_values USING (cell_id)
    WHERE grid_name = 'rain'
), days_at_close AS (
    SELECT aoi_id, month_start, obs_date, sum(weight * precip) / sum(weight) FILTER (precip IS NOT NULL) AS tp
    FROM covered WHERE NOT late GROUP BY ALL
)
SELECT aoi_id, month_start, n_late, tp_at_close, tp AS tp_final
FROM (SELECT aoi_id, month_start, count(*) AS n_late FROM covered WHERE late GROUP BY ALL)
JOIN area_monthly_rain USING (aoi_id, month_start)
LEFT JOIN (SELECT aoi_id, month_start, coalesce(sum(tp), 0) AS tp_at_close FROM days_at_close GROUP BY ALL)
    USING (aoi_id, month_start)
