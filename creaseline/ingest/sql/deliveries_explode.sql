SELECT b.match_id,
       innings_number::SMALLINT AS innings,
       try_cast(over_number AS SMALLINT) AS over_number,
       ball_number::SMALLINT AS ball_in_over,
       batting_team,
       CASE WHEN batting_team = teams[1] THEN teams[2] ELSE teams[1] END AS bowling_team,
       json_extract_string(ball, '$.batter') AS batter,
       json_extract_string(ball, '$.non_striker') AS non_striker,
       json_extract_string(ball, '$.bowler') AS bowler,
       try_cast(json_extract(ball, '$.runs.batter') AS SMALLINT) AS runs_batter,
       try_cast(json_extract(ball, '$.runs.extras') AS SMALLINT) AS runs_extras,
       try_cast(json_extract(ball, '$.runs.total') AS SMALLINT) AS runs_total,
       list_min([{'bytes': strlen(k), 'name': k} FOR k IN json_keys(ball, '$.extras')]).name
           AS extras_type,
       json_extract_string(ball, '$.wickets[0].kind') AS wicket_kind,
       json_extract_string(ball, '$.wickets[0].player_out') AS player_out
FROM document_balls b
JOIN match_flatten m ON m.match_id = b.match_id AND m.raw_ingested_at = b.ingested_at
WHERE NOT super_over
