WITH records(table_name, record) AS (
    SELECT 'team_form', to_json(t) FROM team_form t
    UNION ALL SELECT 'head_to_head', to_json(t) FROM head_to_head t
    UNION ALL SELECT 'venue_effects', to_json(t) FROM venue_effects t
    UNION ALL SELECT 'temporal_features', to_json(t) FROM temporal_features t
    UNION ALL SELECT 'match_set', to_json(t) FROM match_set t
), required(table_name, columns) AS (
    VALUES ('team_form', ['match_id', 'match_date', 'team_home', 'team_away']),
           ('head_to_head', ['match_id', 'h2h_matches_played', 'team_home_h2h_wins']),
           ('venue_effects', ['match_id', 'venue_matches_played']),
           ('temporal_features', ['match_id', 'match_number_in_season']),
           ('match_set', ['match_id', 'match_date', 'season', 'batting_first_won', 'split'])
), bounded(table_name, columns, low, high) AS (
    VALUES ('team_form', ['team_home_form_5', 'team_away_form_5'], 0, 1),
           ('head_to_head', ['h2h_matches_played', 'team_home_h2h_wins'], 0, NULL),
           ('head_to_head', ['team_home_h2h_win_rate'], 0, 1),
           ('venue_effects', ['venue_matches_played'], 0, NULL),
           ('venue_effects', ['venue_bat_first_win_rate'], 0, 1),
           ('temporal_features',
            ['days_since_team_home_last_match', 'days_since_team_away_last_match'], 0, NULL),
           ('temporal_features', ['match_number_in_season'], 1, NULL)
), checks(table_name, column_name, check_name, low, high) AS (
    SELECT table_name, unnest(columns), 'accepted_range', low, high FROM bounded
    UNION ALL SELECT table_name, unnest(columns), 'not_null', NULL, NULL FROM required
    UNION ALL SELECT table_name, 'match_id', unnest(['unique', 'relationships']), NULL, NULL
              FROM required
    UNION ALL SELECT 'match_set', 'split', 'accepted_values', NULL, NULL
), counted AS (
    SELECT checks.*, json_extract_string(record, column_name) AS value, count(record) AS times
    FROM checks
    LEFT JOIN records USING (table_name)
    GROUP BY ALL
)
SELECT table_name, column_name, check_name, sum(CASE check_name
           WHEN 'not_null' THEN if(value IS NULL, times, 0)
           WHEN 'unique' THEN if(value IS NOT NULL AND times > 1, 1, 0)
           WHEN 'relationships' THEN if(value NOT IN (SELECT match_id FROM fact_matches), times, 0)
           WHEN 'accepted_values' THEN if(value NOT IN ('train', 'val', 'holdout'), 1, 0)
           ELSE if(try_cast(value AS DOUBLE) < low OR try_cast(value AS DOUBLE) > high, times, 0)
       END)::BIGINT AS failures
FROM counted
GROUP BY table_name, column_name, check_name
