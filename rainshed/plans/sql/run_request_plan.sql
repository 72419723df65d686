WITH filled AS (
    SELECT r.*, a.aoi_id AS known_area, labels, coalesce(constellation, 'sentinel-2') AS chosen,
           coalesce(start_date, CASE flow_name WHEN 'precipitation' THEN '1993-01-01' WHEN 'ndvi' THEN '2020-01-01'
                                               ELSE '2020-12-10' END) AS first_text,
           coalesce(end_date, CASE flow_name WHEN 'precipitation' THEN '2020-12-31' WHEN 'ndvi' THEN '2020-01-08'
                                             ELSE '2021-02-01' END) AS last_text,
           TRY_CAST(regexp_extract(first_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS first_day,
           TRY_CAST(regexp_extract(last_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS last_day
    FROM run_requests r LEFT JOIN areas a ON a.aoi_id = r.aoi_id
)
SELECT run_id,
       CASE WHEN flow_name NOT IN ('precipitation', 'ndvi', 'water', 'soil_moisture') THEN 'flow'
            WHEN known_area IS NULL THEN 'area'
            WHEN (first_day BETWEEN DATE '0001-01-01' AND last_day) IS NOT TRUE THEN 'dates'
            WHEN flow_name = 'precipitation' AND list_has_any(labels, ['agricultural_area', 'basin']) IS NOT TRUE
                THEN 'label'
            WHEN flow_name = 'water' AND chosen NOT IN ('sentinel-2', 'landsat-5', 'landsat-7', 'landsat-8')
                THEN 'constellation'
            WHEN flow_name = 'ndvi' AND NOT (json_valid(search_params) AND regexp_matches(search_params, '^\s*\{'))
                THEN 'search'
            ELSE 'ok' END AS status,
       IF(status = 'ok', first_day, NULL) AS first_date, IF(status = 'ok', last_day, NULL) AS last_date,
       CASE IF(status = 'ok', flow_name, NULL)
            WHEN 'ndvi' THEN coalesce(data_collection, 'sentinel-s2-l2a-cogs')
            WHEN 'soil_moisture' THEN 'sentinel-1'
            WHEN 'water' THEN IF(chosen = 'sentinel-2', 'sentinel-s2-l2a-cogs', 'landsat-c2l2-sr')
       END AS collection_name
FROM filled
