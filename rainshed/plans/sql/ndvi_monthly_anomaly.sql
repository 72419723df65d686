WITH monthly AS (
    SELECT aoi_id, date_trunc('month', event_date)::DATE AS month_start, count(*) AS n_scenes,
           sum(mean_value * n_pixels) / sum(n_pixels) AS ndvi
    FROM ndvi_events WHERE n_pixels > 0 GROUP BY ALL
)
SELECT *, count(*) OVER other_years AS n_other_years, avg(ndvi) OVER other_years AS usual_ndvi,
       ndvi - usual_ndvi AS anomaly
FROM monthly
WINDOW other_years AS (PARTITION BY aoi_id, month(month_start)
                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
