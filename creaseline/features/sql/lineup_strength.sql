WITH appearances AS (
    SELECT DISTINCT match_id, b.match_date, winner,
           unnest([batting_team, batting_team, bowling_team]) AS team,
           unnest([batter, non_striker, bowler]) AS player
    FROM fact_ball_by_ball b
    JOIN silver_matches USING (match_id)
)
SELECT match_id, team, count(*) AS players, count(rate) AS rated_players, avg(rate) AS mean_win_rate
FROM (SELECT *, (SELECT avg((past.team = past.winner)::INTEGER) FROM appearances past
                 WHERE past.player = a.player AND past.match_date < a.match_date) AS rate
      FROM appearances a)
GROUP BY ALL
