SELECT upload_id, feature_no, reason, feature_id FROM uploaded_features
UNION ALL
SELECT upload_id, 0, 'collection', NULL FROM upload_collections WHERE features IS NULL
