SELECT aoi_id, month(month_start)::INT AS month_no, count(*) AS n_years, avg(tp) AS tp_mean,
       IF(stddev_samp(tp) < 1e-9, 0, stddev_samp(tp)) AS tp_std, median(tp) AS tp_median,
       max(tp) AS tp_max, min(tp) AS tp_min
FROM area_monthly_rain
WHERE year(month_start) BETWEEN 1981 AND 2019
GROUP BY ALL
