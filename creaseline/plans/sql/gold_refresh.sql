-- The star schema built from nothing over the merged silver tables.
WITH merged_balls AS MATERIALIZED (
    SELECT * FROM silver_delivery_load
), decided AS (
    SELECT match_id, season, match_date, venue, toss_decision,
           (SELECT min(team_canonical) FROM team_aliases WHERE team_variant = m.team_home) AS home,
           (SELECT min(team_canonical) FROM team_aliases WHERE team_variant = m.team_away) AS away,
           (SELECT min(team_canonical) FROM team_aliases WHERE team_variant = m.toss_winner) AS toss,
           (SELECT min(team_canonical) FROM team_aliases WHERE team_variant = m.winner) AS winner
    FROM silver_match_load m
    WHERE m.winner IS NOT NULL
)
SELECT 'match' AS kind, match_id AS entity_id, season, match_date, venue, winner,
       if(toss_decision = 'bat', toss, if(toss = home, away, home)) = winner AS batting_first_won,
       count(b.match_id) AS balls, coalesce(sum(runs_total), 0)::BIGINT AS runs
FROM decided
LEFT JOIN merged_balls b USING (match_id)
GROUP BY ALL
UNION ALL BY NAME
SELECT 'player' AS kind, player AS entity_id,
       count(DISTINCT match_id) FILTER (player IN (batter, non_striker)) AS matches_batted,
       count(DISTINCT match_id) FILTER (player = bowler) AS matches_bowled,
       count(*) FILTER (player = batter) AS balls_faced,
       count(*) FILTER (player = bowler) AS balls_bowled
FROM (SELECT *, unnest(list_distinct([batter, non_striker, bowler])) AS player FROM merged_balls)
GROUP BY player
