WITH hits AS (
    SELECT *, scene_date - lag(scene_date) OVER (PARTITION BY aoi_id, collection_name ORDER BY scene_date) AS gap
    FROM scene_hits
    LEFT JOIN (SELECT DISTINCT aoi_id, scene_id, true AS fetched FROM scene_patches WHERE resolution_m = 10)
        USING (aoi_id, scene_id)
)
SELECT aoi_id, collection_name, count(*) AS n_scenes, count(DISTINCT scene_date) AS n_dates,
       min(scene_date) AS first_date, max(scene_date) AS last_date, nullif(max(gap), 0)::INT AS longest_gap_days,
       count(fetched) AS n_fetched,
       count(*) FILTER (fetched IS NULL AND coalesce(cloud_cover, 0) BETWEEN 0 AND 20) AS n_backlog
FROM hits
GROUP BY ALL
