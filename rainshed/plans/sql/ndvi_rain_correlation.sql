SELECT aoi_id, date_diff('month', r.month_start, v.month_start)::INT AS lag_months, count(*) AS n_pairs,
       IF(count(*) >= 3 AND least(stddev_samp(ndvi), stddev_samp(tp)) >= 1e-9, corr(ndvi, tp), NULL) AS correlation
FROM ndvi_monthly_anomaly v JOIN area_monthly_rain r USING (aoi_id)
WHERE n_days > 0 AND lag_months BETWEEN 0 AND 3
GROUP BY ALL
