WITH observed AS (
    SELECT aoi_id, avg(tp) AS observed_mean FROM area_daily_rain WHERE year(obs_date) BETWEEN 1981 AND 2019 GROUP BY ALL
), forecast AS (
    SELECT aoi_id, avg(tp) AS forecast_mean
    FROM ensemble_mean_rain WHERE year(init_date) BETWEEN 1981 AND 2019 GROUP BY ALL
)
SELECT aoi_id, observed_mean, forecast_mean, IF(abs(forecast_mean) > 1e-9, observed_mean / forecast_mean, NULL) AS ratio
FROM (SELECT DISTINCT aoi_id FROM area_listing) LEFT JOIN observed USING (aoi_id) LEFT JOIN forecast USING (aoi_id)
