SELECT kind, spelling, count(DISTINCT match_id) AS match_count, min(match_date) AS first_date,
       max(match_date) AS last_date
FROM (SELECT match_id, match_date, unnest(['team', 'team', 'team', 'team', 'venue']) AS kind,
             unnest([team_home, team_away, toss_winner, winner, venue]) AS spelling
      FROM silver_matches)
ANTI JOIN (SELECT 'team' AS kind, team_variant AS spelling
           FROM team_aliases WHERE team_canonical IS NOT NULL
           UNION SELECT 'venue', venue_alias FROM venue_aliases) USING (kind, spelling)
WHERE spelling IS NOT NULL
GROUP BY ALL
