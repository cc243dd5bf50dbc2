-- The ten features of every occasion under the rules for scoring.
SELECT match_id, request_id,
       list_avg(home_results) AS team_home_form_5,
       list_avg(away_results) AS team_away_form_5,
       meetings AS h2h_matches_played,
       meetings_won AS team_home_h2h_wins,
       meetings_won / nullif(meetings, 0) AS team_home_h2h_win_rate,
       at_venue AS venue_matches_played,
       at_venue_won / nullif(at_venue_labelled, 0) AS venue_bat_first_win_rate,
       (day - home_last_day)::INTEGER AS days_since_team_home_last_match,
       (day - away_last_day)::INTEGER AS days_since_team_away_last_match,
       in_year + 1 AS match_number_in_season
FROM prior_records
WHERE team_home <> team_away
