SELECT f.aoi_id, lead_no, count(*) AS n_pairs, avg(abs(f.spi - o.spi)) AS mae, sqrt(avg((f.spi - o.spi) ** 2)) AS rmse,
       IF(count(*) >= 3 AND least(stddev_samp(f.spi), stddev_samp(o.spi)) >= 1e-9, corr(f.spi, o.spi), NULL)
           AS correlation
FROM forecast_spi f JOIN observed_spi o ON o.aoi_id = f.aoi_id AND month_start = valid_month
WHERE f.status = 'ok' AND o.status = 'ok'
GROUP BY ALL
