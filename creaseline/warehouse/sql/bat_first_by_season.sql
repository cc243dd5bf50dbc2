SELECT season, count(*) AS match_count, count(batting_first_won) AS labelled_count,
       round_even(1000 * sum(batting_first_won::INTEGER) / labelled_count, 0) / 10
           AS bat_first_win_pct
FROM fact_matches
GROUP BY season
