WITH appearances AS (
    SELECT match_id, match_date, player_name,
           sum(if(player_name = batter, runs_batter, 0)) AS runs,
           count(*) FILTER (player_name = batter) AS balls
    FROM (SELECT *, unnest(list_distinct([batter, non_striker, bowler])) AS player_name
          FROM fact_ball_by_ball)
    GROUP BY ALL
)
SELECT a.match_id, a.player_name, count(past.match_id) AS prior_matches,
       coalesce(list_sum(max_by(past.runs, (past.match_date, past.match_id), 5)), 0)::BIGINT
           AS runs_last_5,
       coalesce(list_sum(max_by(past.balls, (past.match_date, past.match_id), 5)), 0)::BIGINT
           AS balls_last_5,
       min(a.match_date - past.match_date)::INTEGER AS days_since_last_match
FROM appearances a
LEFT JOIN appearances past ON past.player_name = a.player_name AND past.match_date < a.match_date
GROUP BY ALL
