SELECT season, batting_team, count(*) AS balls,
       len(list_distinct(list(batter) || list(non_striker))) AS batters,
       count(DISTINCT (batter, bowler)) AS matchups
FROM fact_ball_by_ball
GROUP BY season, batting_team
