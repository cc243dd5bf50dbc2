SELECT match_id, day AS match_date,
       (day - home_last_day)::INTEGER AS days_since_team_home_last_match,
       (day - away_last_day)::INTEGER AS days_since_team_away_last_match,
       in_season + 1 AS match_number_in_season
FROM prior_records
WHERE match_id IS NOT NULL
