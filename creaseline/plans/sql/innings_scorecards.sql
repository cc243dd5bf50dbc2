SELECT match_id, innings, season, match_date, venue, count(*) AS balls,
       sum(runs_total)::BIGINT AS runs, sum(runs_extras)::BIGINT AS extras,
       count(*) FILTER (runs_batter IN (4, 6)) AS boundaries, count(wicket_kind) AS wickets
FROM fact_ball_by_ball
GROUP BY ALL
