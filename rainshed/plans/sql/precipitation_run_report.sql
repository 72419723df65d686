WITH observed AS (
    SELECT aoi_id, count(*) AS events, count(*) FILTER (status = 'capped') AS capped, count(*) - count(spi) AS unscored
    FROM observed_spi GROUP BY ALL
), forecast AS (
    SELECT f.aoi_id, count(DISTINCT init_date) FILTER (event_date IS NULL) AS orphans,
           count(*) - count(tp_mean) AS no_baseline
    FROM forecast_raw_scores f LEFT JOIN precipitation_events e ON e.aoi_id = f.aoi_id AND event_date = init_date
    WHERE year(init_date) BETWEEN 1993 AND 2020
    GROUP BY ALL
)
SELECT aoi_id,
       CASE WHEN list_has_any(labels, ['agricultural_area', 'basin']) IS NOT TRUE THEN 'label'
            WHEN kind != 'polygon' THEN 'geometry'
            WHEN aoi_id NOT IN (SELECT aoi_id FROM area_listing) THEN 'region'
            WHEN events IS NULL THEN 'no_rain' ELSE 'ok' END AS outcome,
       coalesce(events, 0) AS n_events, coalesce(capped, 0) AS n_capped, coalesce(unscored, 0) AS n_unscored,
       coalesce(orphans, 0) AS n_orphan_runs, coalesce(no_baseline, 0) AS n_no_baseline
FROM areas JOIN area_shapes USING (aoi_id) LEFT JOIN observed USING (aoi_id) LEFT JOIN forecast USING (aoi_id)
