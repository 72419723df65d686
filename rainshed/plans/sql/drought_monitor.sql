WITH grouped AS (
    SELECT aoi_id, listed_as AS area_group FROM area_listing UNION SELECT aoi_id, 'all' FROM area_listing
)
SELECT area_group, month_start, count(*) AS n_areas, count(level) AS n_scored,
       count(*) FILTER (level > -1.5 AND level <= -1) AS n_moderate,
       count(*) FILTER (level > -2 AND level <= -1.5) AS n_severe, count(*) FILTER (level <= -2) AS n_extreme,
       coalesce(sum(surface) FILTER (level <= -1), 0) / sum(surface) FILTER (level IS NOT NULL) AS dry_surface_share
FROM (SELECT *, round(spi, 6) AS level FROM observed_spi) JOIN grouped USING (aoi_id) JOIN area_shapes USING (aoi_id)
GROUP BY ALL
