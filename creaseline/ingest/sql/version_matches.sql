-- A match row for every valid document version.
SELECT match_id,
       json_extract_string(info, '$.season') AS season,
       try_cast(json_extract_string(info, '$.dates[0]') AS DATE) AS match_date,
       json_extract_string(info, '$.venue') AS venue,
       json_extract_string(info, '$.city') AS city,
       json_extract_string(info, '$.teams[0]') AS team_home,
       json_extract_string(info, '$.teams[1]') AS team_away,
       json_extract_string(info, '$.toss.winner') AS toss_winner,
       json_extract_string(info, '$.toss.decision') AS toss_decision,
       json_extract_string(info, '$.outcome.winner') AS winner,
       CASE WHEN by_runs IS NOT NULL THEN 'runs'
            WHEN by_wickets IS NOT NULL THEN 'wickets' END AS win_margin_type,
       try_cast(coalesce(by_runs, by_wickets) AS INTEGER) AS win_margin,
       json_extract_string(info, '$.outcome.method') AS method,
       json_extract_string(info, '$.player_of_match[0]') AS player_of_match,
       CASE WHEN json_type(info, '$.officials') = 'OBJECT' THEN json_object(
           'umpires', json_extract_string(info, '$.officials.umpires[*]'),
           'tv_umpires', json_extract_string(info, '$.officials.tv_umpires[*]'),
           'reserve_umpires', json_extract_string(info, '$.officials.reserve_umpires[*]'),
           'match_referees', json_extract_string(info, '$.officials.match_referees[*]')
       )::VARCHAR END AS officials,
       ingested_at AS raw_ingested_at
FROM (SELECT match_id, ingested_at, json_extract(raw_content, '$.info') AS info,
             json_extract_string(info, '$.outcome.by.runs') AS by_runs,
             json_extract_string(info, '$.outcome.by.wickets') AS by_wickets
      FROM valid_versions)
