SELECT match_id, feature, json_extract_string(training, feature)::DOUBLE AS training_value,
       json_extract_string(serving, feature)::DOUBLE AS serving_value
FROM (SELECT match_id, to_json(t) AS training, to_json(s) AS serving,
             unnest(json_keys(to_json(s))[3:]) AS feature
      FROM match_set t
      JOIN serving_features s USING (match_id))
WHERE (training_value IS NULL) <> (serving_value IS NULL)
   OR abs(training_value - serving_value) > 1e-12
