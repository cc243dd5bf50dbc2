-- Each table gives a map from '<column> <check>' to that check's failures.
WITH teams AS (SELECT team_canonical FROM dim_teams), found(table_name, counts) AS (
    SELECT 'dim_teams', MAP {
        'team_canonical unique': (SELECT count(*) FROM (SELECT 1 FROM dim_teams
                                  GROUP BY team_canonical HAVING count(team_canonical) > 1)),
        'team_canonical not_null': count(*) - count(team_canonical),
        'team_short_name not_null': count(*) - count(team_short_name)}
    FROM dim_teams
    UNION ALL
    SELECT 'dim_venues', MAP {
        'page_title unique': (SELECT count(*) FROM (SELECT 1 FROM dim_venues
                              GROUP BY page_title HAVING count(page_title) > 1)),
        'page_title not_null': count(*) - count(page_title),
        'display_title not_null': count(*) - count(display_title)}
    FROM dim_venues
    UNION ALL
    SELECT 'dim_players', MAP {
        'player_name unique': (SELECT count(*) FROM (SELECT 1 FROM dim_players
                               GROUP BY player_name HAVING count(player_name) > 1)),
        'player_name not_null': count(*) - count(player_name)}
    FROM dim_players
    UNION ALL
    SELECT 'fact_matches', MAP {
        'match_id unique': (SELECT count(*) FROM (SELECT 1 FROM fact_matches
                            GROUP BY match_id HAVING count(match_id) > 1)),
        'match_id not_null': count(*) - count(match_id),
        'season not_null': count(*) - count(season),
        'match_date not_null': count(*) - count(match_date),
        'team_home not_null': count(*) - count(team_home),
        'team_away not_null': count(*) - count(team_away),
        'winner not_null': count(*) - count(winner),
        'batting_first not_null': count(*) - count(batting_first),
        'batting_first_won not_null': count(*) - count(batting_first_won),
        'team_home relationships': count(team_home) FILTER (team_home NOT IN (FROM teams)),
        'team_away relationships': count(team_away) FILTER (team_away NOT IN (FROM teams)),
        'winner relationships': count(winner) FILTER (winner NOT IN (FROM teams))}
    FROM fact_matches
    UNION ALL
    SELECT 'fact_ball_by_ball', MAP {
        'delivery_id unique': (SELECT count(*) FROM (SELECT 1 FROM fact_ball_by_ball
                               GROUP BY delivery_id HAVING count(delivery_id) > 1)),
        'delivery_id not_null': count(*) - count(delivery_id),
        'match_id not_null': count(*) - count(match_id),
        'innings not_null': count(*) - count(innings),
        'match_id relationships':
            count(*) FILTER (match_id NOT IN (SELECT match_id FROM fact_matches)),
        'innings accepted_values': count(DISTINCT innings) FILTER (innings NOT BETWEEN 1 AND 4)}
    FROM fact_ball_by_ball
    UNION ALL
    SELECT 'upcoming_fixtures', MAP {
        'fixture_id unique': (SELECT count(*) FROM (SELECT 1 FROM upcoming_fixtures
                              GROUP BY fixture_id HAVING count(fixture_id) > 1)),
        'fixture_id not_null': count(*) - count(fixture_id)}
    FROM upcoming_fixtures
)
SELECT table_name, split_part(key, ' ', 1) AS column_name, split_part(key, ' ', 2) AS check_name,
       value AS failures
FROM (SELECT table_name, unnest(map_entries(counts), recursive := true) FROM found)
