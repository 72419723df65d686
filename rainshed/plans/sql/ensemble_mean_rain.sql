SELECT aoi_id, init_date, step_days, valid_date, avg(rain) AS tp, count(rain) AS n_members
FROM forecast_increments
WHERE NOT dropped
GROUP BY ALL
