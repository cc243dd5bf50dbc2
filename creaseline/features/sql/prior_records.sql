-- What was known before each occasion, found by pairing it with every earlier match.
WITH paired AS (
    SELECT o.*, past.match_date AS past_day, past.match_id AS past_id, past.winner AS past_winner,
           past.batting_first_won AS past_label,
           o.team_home IN (past.team_home, past.team_away) AS has_home,
           o.team_away IN (past.team_home, past.team_away) AS has_away,
           (o.team_home = past.team_home AND o.team_away = past.team_away)
           OR (o.team_home = past.team_away AND o.team_away = past.team_home) AS is_meeting,
           o.venue = past.venue AS same_venue,
           o.season = past.season AS same_season,
           year(o.day) = year(past.match_date) AS same_year
    FROM occasions o
    LEFT JOIN fact_matches past ON past.match_date < o.day
)
SELECT match_id, request_id, day, team_home, team_away, venue,
       max_by(((past_winner = team_home) IS TRUE)::INTEGER, (past_day, past_id), 5)
           FILTER (has_home) AS home_results,
       max_by(((past_winner = team_away) IS TRUE)::INTEGER, (past_day, past_id), 5)
           FILTER (has_away) AS away_results,
       max(past_day) FILTER (has_home) AS home_last_day,
       max(past_day) FILTER (has_away) AS away_last_day,
       count(*) FILTER (is_meeting) AS meetings,
       count(*) FILTER (is_meeting AND past_winner = team_home) AS meetings_won,
       max(past_day) FILTER (is_meeting) AS meeting_last_day,
       count(*) FILTER (same_venue) AS at_venue,
       count(past_label) FILTER (same_venue) AS at_venue_labelled,
       count(*) FILTER (same_venue AND past_label) AS at_venue_won,
       max(past_day) FILTER (same_venue) AS venue_last_day,
       count(*) FILTER (same_season) AS in_season,
       max(past_day) FILTER (same_season) AS season_last_day,
       count(*) FILTER (same_year) AS in_year
FROM paired
GROUP BY match_id, request_id, day, team_home, team_away, venue
