SELECT aoi_id, init_date, month_rank - 1 AS lead_no, valid_month, tp,
       CASE WHEN isfinite(score) THEN score WHEN isinf(score) THEN IF(score > 0 AND tp > 0, 999, NULL)
            WHEN tp = 0 THEN 0 END AS spi,
       CASE WHEN isinf(score) THEN IF(spi IS NULL, 'infinite', 'capped')
            ELSE IF(spi IS NULL, 'missing', 'ok') END AS status
FROM forecast_raw_scores
WHERE month_rank > 1 AND year(init_date) BETWEEN 1993 AND 2020
