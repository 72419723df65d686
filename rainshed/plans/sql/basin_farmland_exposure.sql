SELECT basin_id, month_start, count(*) AS n_fields, count(*) FILTER (round(spi, 6) <= -1) AS n_dry_fields,
       sum(IF(round(spi, 6) <= -1, surface, 0)) / sum(surface) AS dry_surface_share,
       sum(spi * surface) / sum(surface) AS mean_spi
FROM observed_spi JOIN area_basin_assignment USING (aoi_id) JOIN area_listing USING (aoi_id)
JOIN area_shapes USING (aoi_id)
WHERE status = 'ok' AND listed_as = 'agricultural_area' AND basin_id IS NOT NULL
GROUP BY ALL
