SELECT 'matches' AS job, count(*) AS rows_written,
       (SELECT count(*) FROM deliveries_explode) AS child_rows, NULL::BIGINT AS league_rows,
       (SELECT count(*) FROM bronze_match_load) - count(*) AS errors
FROM match_flatten
UNION ALL
SELECT 'venues', count(*) FILTER (is_valid), (SELECT count(venue_alias) FROM venue_aliases), NULL,
       count(*) FILTER (NOT is_valid)
FROM newest_summaries
UNION ALL
SELECT 'fixtures', count(*), NULL, count(*) FILTER (is_league),
       (SELECT count(*) FROM fixture_pages WHERE NOT is_valid)
FROM fixture_sightings
