SELECT kind, value, row_number() OVER (PARTITION BY kind ORDER BY value) AS position
FROM (SELECT 'team' AS kind, team_canonical AS value FROM dim_teams
      UNION SELECT 'venue', venue FROM fact_matches
      UNION SELECT 'page_title', page_title FROM venue_aliases)
WHERE value IS NOT NULL
