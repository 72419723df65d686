-- Each scene hit with the jobs whose collection, platform and cloud tests it passes.
SELECT *,
       collection_name = 'sentinel-s2-l2a-cogs'
           OR collection_name = 'landsat-c2l2-sr' AND cloud_cover BETWEEN 0 AND 10 AS suits_ndvi,
       collection_name = 'sentinel-1' AS suits_moisture,
       CASE WHEN collection_name = 'sentinel-s2-l2a-cogs' THEN 'sentinel-2'
            WHEN collection_name = 'landsat-c2l2-sr' AND cloud_cover BETWEEN 0 AND 20
                 AND platform IN ('LANDSAT_5', 'LANDSAT_7', 'LANDSAT_8') THEN 'landsat' END AS water_constellation
FROM scene_hits
