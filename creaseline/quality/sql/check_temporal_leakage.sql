SELECT *, coalesce(newest_source_date >= fact_date, false) AS leaks
FROM (SELECT match_id,
             unnest(['team_form', 'head_to_head', 'venue_effects', 'temporal_features'])
                 AS feature_table,
             day AS feature_date,
             day AS fact_date,
             unnest([greatest(home_last_day, away_last_day), meeting_last_day, venue_last_day,
                     greatest(home_last_day, away_last_day, season_last_day)]) AS newest_source_date
      FROM prior_records
      WHERE match_id IS NOT NULL)
