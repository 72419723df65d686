WITH paired AS (
    SELECT f.aoi_id, init_date, f.tp AS forecast_tp, coalesce(m.first12_tp, 0) AS early_tp, f.score AS ahead,
           early_tp - c.tp_mean * 13 / 30.5 AS excess,
           IF(abs(excess) <= 1e-9, 0, excess) / (c.tp_std * 13 / 30.5) AS so_far
    FROM forecast_raw_scores f
    LEFT JOIN area_monthly_rain m ON m.aoi_id = f.aoi_id AND month_start = valid_month AND year(month_start) <= 2020
    LEFT JOIN rain_climatology c ON c.aoi_id = f.aoi_id AND month_no = month(init_date)
    WHERE month_rank = 1 AND year(init_date) BETWEEN 1993 AND 2020
)
SELECT aoi_id, init_date, forecast_tp, early_tp AS first12_tp,
       CASE WHEN isfinite(score) THEN score WHEN isinf(score) THEN IF(score > 0 AND forecast_tp > 0, 999, NULL)
            WHEN forecast_tp = 0 THEN 0 END AS spi,
       CASE WHEN isinf(score) THEN IF(spi IS NULL, 'infinite', 'capped')
            ELSE IF(spi IS NULL, 'missing', 'ok') END AS status
FROM (SELECT *, (IF(NOT isnan(ahead), ahead, 0) + IF(NOT isnan(so_far), so_far, 0)) / 2 AS score FROM paired)
