SELECT match_id, day AS match_date, team_home, team_away, meetings AS h2h_matches_played,
       meetings_won AS team_home_h2h_wins,
       meetings_won / nullif(meetings, 0) AS team_home_h2h_win_rate
FROM prior_records
WHERE match_id IS NOT NULL
