WITH rain AS (
    SELECT * FROM rain_climatology UNPIVOT (amount FOR statistic IN (tp_mean, tp_std, tp_median, tp_max, tp_min))
), forecast AS (
    SELECT * FROM forecast_climatology UNPIVOT (amount FOR statistic IN (tp_mean, tp_std, tp_min, tp_max))
), others AS (
    SELECT DISTINCT aoi_id, unnest(json_keys(CASE WHEN json_valid(properties) THEN properties END)) AS property
    FROM areas WHERE aoi_id IN (SELECT aoi_id FROM area_listing)
)
SELECT aoi_id, 'CHIRPS_SPI' AS property, concat(statistic[4:], '/', month_no) AS entry_path, amount FROM rain
UNION ALL
SELECT aoi_id, 'SEAS_SPI', concat(init_month, '/', statistic[4:], '/', month_rank, '.0'), amount FROM forecast
UNION ALL
SELECT aoi_id, 'seas2chirps', '', ratio FROM forecast_ratio WHERE ratio IS NOT NULL
UNION ALL
SELECT aoi_id, property, '', NULL FROM others WHERE property NOT IN ('CHIRPS_SPI', 'SEAS_SPI', 'seas2chirps')
