SELECT match_id,
       sum(if(innings = 1, runs_total, 0))::BIGINT AS first_runs,
       sum(if(innings = 2, runs_total, 0))::BIGINT AS second_runs,
       count(wicket_kind) FILTER (innings = 2) AS second_wickets,
       count(*) FILTER (runs_total <> runs_batter::INTEGER + runs_extras) AS bad_totals,
       CASE WHEN method IS NOT NULL THEN NULL
            WHEN win_margin_type = 'runs' THEN win_margin = first_runs - second_runs
            WHEN win_margin_type = 'wickets' THEN win_margin = 10 - second_wickets
       END AS margin_agrees
FROM silver_deliveries
JOIN silver_matches USING (match_id)
GROUP BY match_id, method, win_margin_type, win_margin
