WITH posts AS (
    SELECT DISTINCT post_id, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM event_posts
), elements AS (
    SELECT post_id, generate_subscripts(items, 1)::INT AS event_no, unnest(items) AS event
    FROM (SELECT post_id, json_extract(doc, '$[*]') AS items FROM posts WHERE json_type(doc) = 'ARRAY')
), fields AS (
    SELECT *,
           CASE WHEN json_type(event, '$.labels') = 'VARCHAR' THEN [event ->> '$.labels']
                WHEN json_type(event, '$.labels') = 'ARRAY'
                     AND list_has_all(['VARCHAR'], json_type(event, '$.labels[*]'))
                    THEN event ->> '$.labels[*]' END AS names,
           IF(regexp_full_match((event -> '$.aoi_id')::VARCHAR, '-?[0-9]+|"[0-9]+"'),
              TRY_CAST(event ->> '$.aoi_id' AS BIGINT), NULL) AS area,
           IF(regexp_full_match((event -> '$.datetime')::VARCHAR, '"[0-9]{4}-[0-9]{2}-[0-9]{2}"'),
              TRY_CAST(event ->> '$.datetime' AS DATE), NULL) AS dated,
           [TRY_CAST(value AS DOUBLE)
            FOR value IN json_extract(event -> '$.keyed_values', ['mean_value', 'water_pixels', 'CHIRPS_SPI_actual'])
            IF json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')][1] AS first_number
    FROM elements
)
SELECT post_id, event_no,
       CASE WHEN json_type(event) IS DISTINCT FROM 'OBJECT' THEN 'event' WHEN names IS NULL THEN 'labels'
            WHEN area IS NULL THEN 'aoi_id' WHEN dated IS NULL OR dated < DATE '0001-01-01' THEN 'datetime'
            WHEN json_type(event, '$.keyed_values') IS DISTINCT FROM 'OBJECT' THEN 'keyed_values'
            ELSE 'ok' END AS reason,
       IF(reason = 'ok', names, NULL) AS labels, IF(reason = 'ok', area, NULL) AS aoi_id,
       IF(reason = 'ok', dated, NULL) AS event_date, IF(reason = 'ok', first_number, NULL) AS amount
FROM fields
UNION ALL
SELECT post_id, 0, 'body', NULL, NULL, NULL, NULL FROM posts WHERE json_type(doc) IS DISTINCT FROM 'ARRAY'
