SELECT aoi_id, month_start, tp, spi, status FROM stream_observed_spi WHERE year(month_start) <= 2020
