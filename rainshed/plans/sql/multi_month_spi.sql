WITH totals AS (
    SELECT m.aoi_id, span_months, m.month_start, month(m.month_start) AS month_no, sum(earlier.tp) AS tp
    FROM area_monthly_rain m
    JOIN area_monthly_rain earlier USING (aoi_id)
    JOIN (VALUES (3), (6), (12)) spans (span_months)
        ON date_diff('month', earlier.month_start, m.month_start) BETWEEN 0 AND span_months - 1
    GROUP BY ALL
    HAVING count(*) = span_months
), baseline AS (
    SELECT aoi_id, span_months, month_no, avg(tp) AS tp_mean, IF(stddev_samp(tp) < 1e-9, 0, stddev_samp(tp)) AS tp_std
    FROM totals WHERE year(month_start) BETWEEN 1981 AND 2019 GROUP BY ALL
), scored AS (
    SELECT *, IF(abs(tp - tp_mean) <= 1e-9, 0, tp - tp_mean) / tp_std AS score
    FROM totals LEFT JOIN baseline USING (aoi_id, span_months, month_no)
    WHERE year(month_start) BETWEEN 1993 AND 2020
)
SELECT aoi_id, span_months, month_start, tp,
       CASE WHEN isfinite(score) THEN score WHEN isinf(score) THEN IF(score > 0 AND tp > 0, 999, NULL)
            WHEN tp = 0 THEN 0 END AS spi,
       CASE WHEN isinf(score) THEN IF(spi IS NULL, 'infinite', 'capped')
            ELSE IF(spi IS NULL, 'missing', 'ok') END AS status
FROM scored
