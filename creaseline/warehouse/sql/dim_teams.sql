SELECT DISTINCT team_canonical, team_short_name
FROM team_aliases
WHERE team_canonical IS NOT NULL
  AND team_variant IN (SELECT unnest([team_home, team_away]) FROM silver_matches)
