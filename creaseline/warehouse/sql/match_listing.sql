SELECT row_number() OVER (ORDER BY match_date, match_id) AS position,
       match_id, season, match_date, venue, city, team_home, team_away, toss_winner,
       toss_decision, batting_first, winner, batting_first_won, win_margin_type, win_margin
FROM fact_matches
