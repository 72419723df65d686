WITH totals AS (
    SELECT cell_id, month_start, month(month_start) AS month_no, coalesce(sum(precip), 0) AS tp
    FROM rain_values GROUP BY ALL
), baseline AS (
    SELECT cell_id, month_no, avg(tp) AS tp_mean, IF(stddev_samp(tp) < 1e-9, 0, stddev_samp(tp)) AS tp_std
    FROM totals WHERE year(month_start) BETWEEN 1981 AND 2019 GROUP BY ALL
), scored AS (
    SELECT *, IF(abs(tp - tp_mean) <= 1e-9, 0, tp - tp_mean) / tp_std AS score
    FROM totals LEFT JOIN baseline USING (cell_id, month_no)
    WHERE year(month_start) BETWEEN 1993 AND 2020
)
SELECT cell_id, month_start, tp,
       CASE WHEN isfinite(score) THEN score WHEN isinf(score) THEN IF(score > 0 AND tp > 0, 999, NULL)
            WHEN tp = 0 THEN 0 END AS spi,
       CASE WHEN isinf(score) THEN IF(spi IS NULL, 'infinite', 'capped')
            ELSE IF(spi IS NULL, 'missing', 'ok') END AS status
FROM scored
