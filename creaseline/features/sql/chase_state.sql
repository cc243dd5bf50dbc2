SELECT match_id, over_number, ball_in_over,
       coalesce(sum(runs_total) OVER earlier, 0)::BIGINT AS runs_scored,
       10 - count(wicket_kind) OVER earlier AS wickets_in_hand,
       count(*) FILTER (coalesce(extras_type, '') NOT IN ('wides', 'noballs')) OVER earlier
           AS legal_balls,
       6 * runs_scored / nullif(legal_balls, 0) AS run_rate,
       (first_runs + 1 - runs_scored)::BIGINT AS runs_needed
FROM fact_ball_by_ball
LEFT JOIN (SELECT match_id, sum(runs_total) AS first_runs
           FROM fact_ball_by_ball WHERE innings = 1 GROUP BY match_id) USING (match_id)
WHERE innings = 2
WINDOW earlier AS (PARTITION BY match_id ORDER BY over_number, ball_in_over
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
