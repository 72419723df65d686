WITH fits AS (
    SELECT f.aoi_id, month_rank, count(*) AS pairs,
           count(*) >= 3 AND least(stddev_samp(f.tp), stddev_samp(o.tp)) >= 1e-9 AS is_sloped,
           IF(is_sloped, regr_slope(o.tp, f.tp), 0) AS b, IF(is_sloped, regr_intercept(o.tp, f.tp), avg(o.tp)) AS a
    FROM forecast_months f JOIN area_monthly_rain o ON o.aoi_id = f.aoi_id AND month_start = valid_month
    WHERE year(init_date) >= 1993 AND year(valid_month) <= 2019 AND n_days > 0
    GROUP BY f.aoi_id, month_rank
)
SELECT aoi_id, init_date, month_rank, tp AS forecast_tp, coalesce(pairs, 0) AS n_pairs,
       IF(abs(b) <= 1e-9, 0, b) AS slope, IF(abs(a) <= 1e-9, 0, a) AS intercept,
       IF(a + b * tp <= 1e-9, 0, a + b * tp) AS calibrated_tp
FROM forecast_months LEFT JOIN fits USING (aoi_id, month_rank)
WHERE year(init_date) >= 2020
