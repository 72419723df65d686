WITH compared AS (
    SELECT aoi_id, month_start, spi, soil_moisture - avg(soil_moisture) OVER other_years AS soil_anomaly,
           ndvi - avg(ndvi) OVER other_years AS ndvi_anomaly
    FROM area_month_panel JOIN area_listing USING (aoi_id)
    WHERE listed_as = 'agricultural_area'
    WINDOW other_years AS (PARTITION BY aoi_id, month(month_start)
                           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT *, CASE WHEN round(ndvi_anomaly, 6) < 0 THEN 'alert' WHEN round(soil_anomaly, 6) < 0 THEN 'warning'
               WHEN ndvi_anomaly IS NULL AND soil_anomaly IS NULL THEN 'unknown' ELSE 'watch' END AS stage
FROM compared WHERE round(spi, 6) <= -1
