SELECT match_id, split, label,
       COLUMNS('_form_5$|h2h_|^venue_|^days_since_|^match_number_')::DOUBLE,
       (SELECT position FROM one_hot_vocabulary WHERE feature_name = 'team_home_' || team_home)
           AS home_position,
       (SELECT position FROM one_hot_vocabulary WHERE feature_name = 'team_away_' || team_away)
           AS away_position,
       (SELECT position FROM one_hot_vocabulary WHERE feature_name = 'venue_' || venue)
           AS venue_position,
       (SELECT 10 + count(*) FROM one_hot_vocabulary)::INTEGER AS width
FROM labelled_matches
