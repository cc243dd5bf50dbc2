SELECT match_id, day AS match_date, team_home, team_away,
       list_avg(home_results) AS team_home_form_5, list_avg(away_results) AS team_away_form_5
FROM prior_records
WHERE match_id IS NOT NULL
