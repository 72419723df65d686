WITH shares AS (
    SELECT aoi_id, constellation,
           seen_pixels > 0 AND seen_pixels * 10 >= 9 * max(seen_pixels) OVER (PARTITION BY aoi_id, constellation) AS used,
           IF(used, water_pixels / seen_pixels, NULL) AS share, IF(used, event_date, NULL) AS seen_on
    FROM water_extent_events
)
SELECT aoi_id, constellation, count(share) AS n_scenes, count(*) - n_scenes AS n_left_out,
       min(seen_on) AS first_date, max(seen_on) AS last_date,
       avg(share) AS mean_share, min(share) AS min_share, max(share) AS max_share,
       IF(n_scenes >= 3 AND first_date < last_date,
          regr_slope(share, (seen_on - DATE '1970-01-01') / 365.25::DOUBLE), NULL) AS share_per_year
FROM shares GROUP BY aoi_id, constellation
