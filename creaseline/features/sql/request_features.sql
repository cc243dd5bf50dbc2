SELECT * EXCLUDE (match_id) FROM serving_features WHERE request_id IS NOT NULL
