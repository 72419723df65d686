WITH scores AS (SELECT *, round(spi, 6) <= -1 AS dry FROM forecast_spi WHERE spi IS NOT NULL)
SELECT s.aoi_id, s.valid_month, s.init_date,
       CASE WHEN NOT s.dry THEN 'lifted' WHEN p.dry THEN 'kept' ELSE 'raised' END AS warning,
       s.spi, p.init_date AS previous_init, p.spi AS previous_spi
FROM scores s
ASOF LEFT JOIN scores p ON p.aoi_id = s.aoi_id AND p.valid_month = s.valid_month AND s.init_date > p.init_date
WHERE s.dry OR p.dry
