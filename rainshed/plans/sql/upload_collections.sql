-- Each distinct upload with its features, which are null if the body is no feature collection.
SELECT upload_id, received_at,
       IF(json_type(doc, '$.features') = 'ARRAY'
          AND coalesce(doc -> '$.type', '"FeatureCollection"') = '"FeatureCollection"',
          json_extract(doc, '$.features[*]'), NULL) AS features
FROM (SELECT DISTINCT upload_id, received_at, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM area_uploads)
