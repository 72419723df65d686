SELECT DISTINCT f.aoi_id, init_date, IF(day(init_date) = 1, 'no_rain', 'mid_month') AS reason
FROM forecast_months f LEFT JOIN area_monthly_rain m ON m.aoi_id = f.aoi_id AND month_start = init_date
WHERE year(init_date) BETWEEN 1993 AND 2020 AND month_start IS NULL
