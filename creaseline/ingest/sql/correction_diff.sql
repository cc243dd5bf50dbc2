WITH balls AS (
    SELECT match_id,
           count(*) FILTER (stored.batter IS NULL) AS added,
           count(*) FILTER (sent.batter IS NULL) AS removed,
           count(*) FILTER (stored.batter IS NOT NULL AND sent.batter IS NOT NULL
                            AND sent IS DISTINCT FROM stored) AS changed
    FROM deliveries_explode sent
    FULL JOIN silver_deliveries stored USING (match_id, innings, over_number, ball_in_over)
    GROUP BY match_id
)
SELECT match_id,
       coalesce(array_to_string(
           [field FOR field IN ['season', 'match_date', 'venue', 'city', 'team_home', 'team_away',
                'toss_winner', 'toss_decision', 'winner', 'win_margin_type', 'win_margin',
                'method', 'player_of_match']
            IF json_extract_string(to_json(sent), field)
               IS DISTINCT FROM json_extract_string(to_json(stored), field)], ','), '')
           AS changed_fields,
       coalesce(added, 0) AS balls_added,
       coalesce(removed, 0) AS balls_removed,
       coalesce(changed, 0) AS balls_changed
FROM match_flatten sent
JOIN silver_matches stored USING (match_id)
LEFT JOIN balls USING (match_id)
