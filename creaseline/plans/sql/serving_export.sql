SELECT 'fact_matches' AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM fact_matches WHERE COLUMNS(*) IS NOT NULL) AS rows_with_null
FROM fact_matches
UNION ALL
SELECT 'upcoming_fixtures', count(*),
       count(*) - (SELECT count(*) FROM upcoming_fixtures WHERE COLUMNS(*) IS NOT NULL)
FROM upcoming_fixtures
UNION ALL
SELECT 'dim_teams', count(*),
       count(*) - (SELECT count(*) FROM dim_teams WHERE COLUMNS(*) IS NOT NULL)
FROM dim_teams
UNION ALL
SELECT 'dim_venues', count(*),
       count(*) - (SELECT count(*) FROM dim_venues WHERE COLUMNS(*) IS NOT NULL)
FROM dim_venues
UNION ALL
SELECT 'match_set', count(*),
       count(*) - (SELECT count(*) FROM match_set WHERE COLUMNS(*) IS NOT NULL)
FROM match_set
