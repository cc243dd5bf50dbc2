-- Each table gives a map from '<column> <check>' to that check's failures.
WITH found(table_name, counts) AS (
    SELECT 'matches', MAP {
        'match_id unique': (SELECT count(*) FROM (SELECT 1 FROM silver_matches
                            GROUP BY match_id HAVING count(match_id) > 1)),
        'match_id not_null': count(*) - count(match_id),
        'season not_null': count(*) - count(season),
        'match_date not_null': count(*) - count(match_date),
        'team_home not_null': count(*) - count(team_home),
        'team_away not_null': count(*) - count(team_away)}
    FROM silver_matches
    UNION ALL
    SELECT 'deliveries', MAP {
        'match_id not_null': count(*) - count(match_id),
        'innings not_null': count(*) - count(innings),
        'over_number not_null': count(*) - count(over_number),
        'ball_in_over not_null': count(*) - count(ball_in_over),
        'batting_team not_null': count(*) - count(batting_team),
        'bowling_team not_null': count(*) - count(bowling_team),
        'match_id relationships':
            count(*) FILTER (match_id NOT IN (SELECT match_id FROM silver_matches)),
        'innings accepted_values': count(DISTINCT innings) FILTER (innings NOT BETWEEN 1 AND 4)}
    FROM silver_deliveries
    UNION ALL
    SELECT 'venues', MAP {
        'page_title unique': (SELECT count(*) FROM (SELECT 1 FROM venue_load
                              GROUP BY page_title HAVING count(page_title) > 1)),
        'page_title not_null': count(*) - count(page_title),
        'display_title not_null': count(*) - count(display_title)}
    FROM venue_load
    UNION ALL
    SELECT 'venue_aliases', MAP {
        'venue_alias unique': (SELECT count(*) FROM (SELECT 1 FROM venue_alias_load
                               GROUP BY venue_alias HAVING count(venue_alias) > 1)),
        'venue_alias not_null': count(*) - count(venue_alias),
        'page_title not_null': count(*) - count(page_title),
        'page_title relationships': count(page_title) FILTER (NOT has_venue)}
    FROM venue_alias_load
    UNION ALL
    SELECT 'fixtures', MAP {
        'fixture_id unique': (SELECT count(*) FROM (SELECT 1 FROM fixture_load
                              GROUP BY fixture_id HAVING count(fixture_id) > 1)),
        'fixture_id not_null': count(*) - count(fixture_id),
        'is_league not_null': count(*) - count(is_league)}
    FROM fixture_load
)
SELECT table_name, split_part(key, ' ', 1) AS column_name, split_part(key, ' ', 2) AS check_name,
       value AS failures
FROM (SELECT table_name, unnest(map_entries(counts), recursive := true) FROM found)
