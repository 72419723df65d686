WITH applied AS (
    SELECT coalesce(feature_id, concat(upload_id, ':', feature_no)) AS area_key,
           IF(feature_id IS NULL, 'inserted', 'updated') AS outcome, upload_id, feature_no,
           IF(json_type(feature, '$.labels') = 'ARRAY', json_array_length(feature, '$.labels'), NULL) AS n_labels,
           feature -> '$.properties' AS doc
    FROM uploaded_features
    WHERE reason = 'ok' AND (feature_id IS NULL OR feature_id IN (SELECT aoi_id::VARCHAR FROM areas))
    QUALIFY row_number() OVER (PARTITION BY area_key ORDER BY received_at DESC, upload_id DESC, feature_no DESC) = 1
), merged AS (
    SELECT * FROM applied
    UNION ALL
    SELECT aoi_id::VARCHAR, 'kept', NULL, NULL, len(labels), CASE WHEN json_valid(properties) THEN properties::JSON END
    FROM areas WHERE aoi_id::VARCHAR NOT IN (SELECT area_key FROM applied)
)
SELECT area_key, outcome, upload_id, feature_no, n_labels::INT AS n_labels,
       IF(json_type(doc, '$.name') = 'VARCHAR', doc ->> '$.name', NULL) AS area_name
FROM merged
