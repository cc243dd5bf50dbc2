SELECT match_id, ingested_at, teams, unnest(items) AS innings,
       generate_subscripts(items, 1) AS innings_number
FROM (SELECT match_id, ingested_at, json_extract_string(raw_content, '$.info.teams[*]') AS teams,
             json_extract(raw_content, '$.innings[*]') AS items
      FROM document_versions)
