WITH scored AS (
    SELECT m.*, IF(abs(tp - tp_mean) <= 1e-9, 0, tp - tp_mean) / tp_std AS score
    FROM area_monthly_rain m
    LEFT JOIN rain_climatology c ON c.aoi_id = m.aoi_id AND month_no = month(month_start)
    WHERE year(month_start) >= 1993
)
SELECT aoi_id, month_start, tp, n_days,
       CASE WHEN isfinite(score) THEN score WHEN isinf(score) THEN IF(score > 0 AND tp > 0, 999, NULL)
            WHEN tp = 0 THEN 0 END AS spi,
       CASE WHEN isinf(score) THEN IF(spi IS NULL, 'infinite', 'capped')
            ELSE IF(spi IS NULL, 'missing', 'ok') END AS status
FROM scored
