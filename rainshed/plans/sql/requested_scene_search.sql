WITH searches AS (
    SELECT run_id, aoi_id, collection_name, first_date, last_date,
           CASE WHEN flow_name = 'ndvi' THEN search_params::JSON
                WHEN flow_name = 'water' AND constellation LIKE 'landsat%' THEN json_object('query', json_object(
                    'eo:cloud_cover', json_object('gte', 0, 'lte', 20),
                    'platform', json_object('in', [replace(upper(constellation), '-', '_')]))) END AS params
    FROM run_request_plan JOIN run_requests USING (run_id)
    WHERE status = 'ok'
), settings AS (
    SELECT *, params -> '$.query."eo:cloud_cover".gte' AS least_cloud,
           params -> '$.query."eo:cloud_cover".lte' AS most_cloud,
           params -> '$.query.platform.in' AS names, params -> '$.max_items' AS item_limit
    FROM searches
)
SELECT run_id, scene_id, aoi_id, scene_date,
       row_number() OVER (PARTITION BY run_id ORDER BY acquired_at, scene_id) AS hit_no
FROM settings JOIN scene_hits USING (aoi_id, collection_name)
WHERE scene_date BETWEEN first_date AND last_date
  AND IF(json_type(least_cloud) IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
         NOT isnan(cloud_cover) AND cloud_cover >= TRY_CAST(least_cloud AS DOUBLE), true)
  AND IF(json_type(most_cloud) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), cloud_cover <= TRY_CAST(most_cloud AS DOUBLE), true)
  AND IF(json_type(names) = 'ARRAY', list_contains(TRY_CAST(names AS JSON[]), to_json(platform)), true)
QUALIFY IF(json_type(item_limit) = 'UBIGINT', hit_no <= TRY_CAST(item_limit AS UBIGINT), true)
