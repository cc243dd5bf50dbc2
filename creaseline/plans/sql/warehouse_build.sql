WITH built(layer, table_name, row_count) AS (
    SELECT 'silver', 'matches', count(*) FROM silver_matches
    UNION ALL SELECT 'silver', 'deliveries', count(*) FROM silver_deliveries
    UNION ALL SELECT 'silver', 'venues', count(*) FROM venue_load
    UNION ALL SELECT 'silver', 'venue_aliases', count(*) FROM venue_alias_load
    UNION ALL SELECT 'silver', 'fixtures', count(*) FROM fixture_load
    UNION ALL SELECT 'gold', 'fact_matches', count(*) FROM fact_matches
    UNION ALL SELECT 'gold', 'fact_ball_by_ball', count(*) FROM fact_ball_by_ball
    UNION ALL SELECT 'gold', 'dim_teams', count(*) FROM dim_teams
    UNION ALL SELECT 'gold', 'dim_players', count(*) FROM dim_players
    UNION ALL SELECT 'gold', 'dim_venues', count(*) FROM dim_venues
    UNION ALL SELECT 'gold', 'upcoming_fixtures', count(*) FROM upcoming_fixtures
    UNION ALL SELECT 'features', 'team_form', count(*) FROM team_form
    UNION ALL SELECT 'features', 'head_to_head', count(*) FROM head_to_head
    UNION ALL SELECT 'features', 'venue_effects', count(*) FROM venue_effects
    UNION ALL SELECT 'features', 'temporal_features', count(*) FROM temporal_features
    UNION ALL SELECT 'features', 'match_set', count(*) FROM match_set
)
SELECT layer, table_name, row_count, count(*) FILTER (failures > 0) AS failed_checks
FROM built
JOIN (FROM silver_checks UNION ALL FROM gold_checks UNION ALL FROM feature_checks)
     USING (table_name)
GROUP BY ALL
