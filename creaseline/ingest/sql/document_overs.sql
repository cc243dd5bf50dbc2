SELECT match_id, ingested_at, teams, innings_number,
       json_extract_string(innings, '$.team') AS batting_team,
       coalesce(json_extract_string(innings, '$.super_over') = 'true', false) AS super_over,
       unnest(json_extract(innings, '$.overs[*]')) AS one_over
FROM document_innings
