SELECT month_start, (row_number() OVER (PARTITION BY month_start ORDER BY round(spi, 6), aoi_id))::INT AS dry_rank,
       aoi_id, tp, spi
FROM observed_spi
WHERE status = 'ok'
QUALIFY dry_rank <= 10
