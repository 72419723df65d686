SELECT lower_id AS aoi_id, month_start, count(*) AS n_basins, sum(surface * tp) / sum(surface) AS tp
FROM drainage_pairs
JOIN areas lake ON lake.aoi_id = lower_id AND list_contains(lake.labels, 'waterbody')
JOIN areas basin ON basin.aoi_id = upper_id AND list_contains(basin.labels, 'basin')
JOIN area_shapes s ON s.aoi_id = upper_id
JOIN area_monthly_rain r ON r.aoi_id = upper_id
WHERE upper_id != lower_id
GROUP BY lower_id, month_start
