SELECT match_id, day AS match_date, venue, at_venue AS venue_matches_played,
       at_venue_won / nullif(at_venue, 0) AS venue_bat_first_win_rate
FROM prior_records
WHERE match_id IS NOT NULL
