SELECT count(*) AS match_count, count(DISTINCT season) AS season_count,
       100 * avg(batting_first_won::INTEGER) AS bat_first_win_pct
FROM fact_matches
