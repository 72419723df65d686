SELECT aoi_id, month(init_date)::INT AS init_month, month_rank, count(*) AS n_runs, avg(tp) AS tp_mean,
       IF(stddev_samp(tp) < 1e-9, 0, stddev_samp(tp)) AS tp_std, min(tp) AS tp_min, max(tp) AS tp_max
FROM forecast_months
WHERE year(init_date) BETWEEN 1993 AND 2019
GROUP BY ALL
