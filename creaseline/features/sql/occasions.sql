-- Everything that needs features: each decided match and each accepted request.
SELECT match_id, NULL::BIGINT AS request_id, match_date AS day, team_home, team_away, venue, season
FROM fact_matches
UNION
SELECT NULL, request_id, target_date, team_home, team_away, venue, NULL
FROM prediction_requests
WHERE team_home <> team_away
