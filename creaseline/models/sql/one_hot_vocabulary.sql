SELECT feature, category, (9 + row_number() OVER (ORDER BY place, category))::INTEGER AS position,
       feature || '_' || category AS feature_name
FROM (SELECT DISTINCT unnest([1, 2, 3]) AS place,
             unnest(['team_home', 'team_away', 'venue']) AS feature,
             unnest([team_home, team_away, venue]) AS category
      FROM labelled_matches
      WHERE split = 'train')
WHERE category IS NOT NULL
