-- The six lead scores of each run side by side, over all dates.
WITH guarded AS (
    SELECT *, CASE WHEN isfinite(score) THEN score WHEN isinf(score) THEN IF(score > 0 AND tp > 0, 999, NULL)
                   WHEN tp = 0 THEN 0 END AS spi
    FROM forecast_raw_scores
)
SELECT aoi_id, init_date AS event_date,
       max(spi) FILTER (month_rank = 2) AS lead_1, max(spi) FILTER (month_rank = 3) AS lead_2,
       max(spi) FILTER (month_rank = 4) AS lead_3, max(spi) FILTER (month_rank = 5) AS lead_4,
       max(spi) FILTER (month_rank = 6) AS lead_5, max(spi) FILTER (month_rank = 7) AS lead_6
FROM guarded
GROUP BY ALL
