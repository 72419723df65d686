-- Each feature with its verdict. In "outline", every pair of numbers in the coordinates is a P.
WITH elements AS (
    SELECT upload_id, received_at, generate_subscripts(features, 1)::INT AS feature_no, unnest(features) AS feature
    FROM upload_collections
), outlined AS (
    SELECT *, (feature -> '$.geometry.coordinates')::VARCHAR AS coordinates,
           regexp_replace(coordinates, '\[[-+.0-9eE]+,[-+.0-9eE]+\]', 'P', 'g') AS outline,
           regexp_replace(regexp_replace(outline, '\[P(,P){3,}\]', 'R', 'g'), '\[R(,R)*\]', 'G', 'g') AS form
    FROM elements
)
SELECT upload_id, received_at, feature_no, feature, coordinates,
       CASE WHEN json_type(feature) IS DISTINCT FROM 'OBJECT'
                 OR coalesce(feature -> '$.type', '"Feature"') != '"Feature"' THEN 'type'
            WHEN (json_type(feature, '$.geometry.type') = 'VARCHAR' AND regexp_full_match(form, 'P|G|\[G(,G)*\]'))
                 IS NOT TRUE THEN 'geometry'
            WHEN json_type(feature, '$.properties') NOT IN ('NULL', 'OBJECT') THEN 'properties'
            WHEN json_type(feature, '$.id') NOT IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT') THEN 'id'
            WHEN NOT regexp_full_match((feature -> '$.bbox')::VARCHAR, 'null|\[[-+.0-9eE]+(,[-+.0-9eE]+){3}\]')
                THEN 'bbox'
            WHEN json_type(feature, '$.labels') NOT IN ('NULL', 'ARRAY')
                 OR NOT list_has_all(['VARCHAR'], json_type(feature, '$.labels[*]')) THEN 'labels'
            ELSE 'ok' END AS reason,
       IF(reason = 'ok', feature ->> '$.id', NULL) AS feature_id
FROM outlined
