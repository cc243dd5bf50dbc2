SELECT 'team' AS kind, count(*) FILTER (feature = 'team_home') AS known_count,
       (SELECT count(DISTINCT team_canonical) FROM dim_teams) AS total_count
FROM one_hot_vocabulary
UNION ALL
SELECT 'venue', count(*) FILTER (feature = 'venue'),
       (SELECT count(DISTINCT venue) FROM fact_matches)
FROM one_hot_vocabulary
