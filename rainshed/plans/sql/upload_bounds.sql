WITH points AS (
    SELECT *, IF(reason = 'ok', coordinates, NULL) AS valid,
           regexp_extract_all(valid, '\[([-+.0-9eE]+),', 1)::DOUBLE[] AS xs,
           regexp_extract_all(valid, ',([-+.0-9eE]+)\]', 1)::DOUBLE[] AS ys
    FROM uploaded_features
)
SELECT upload_id, count(feature_no)::INT AS n_features, count(valid)::INT AS n_valid,
       max(feature_id) FILTER (feature_no = 1) AS first_id,
       min(list_min(xs)) AS xmin, min(list_min(ys)) AS ymin, max(list_max(xs)) AS xmax, max(list_max(ys)) AS ymax
FROM upload_collections LEFT JOIN points USING (upload_id)
WHERE features IS NOT NULL
GROUP BY upload_id
