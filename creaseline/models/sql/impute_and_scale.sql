-- The dense matrix in long form, zeros included.
WITH cells AS (
    SELECT split, unnest(range(10))::INTEGER AS position,
           unnest(json_keys(to_json(m))[4:13]) AS feature_name,
           unnest(json_extract_string(to_json(m), '$.*')[4:13])::DOUBLE AS value
    FROM feature_matrix m
    UNION ALL
    SELECT split, unnest(v.positions), unnest(v.names),
           unnest([((p IN (home_position, away_position, venue_position)) IS TRUE)::INTEGER
                   FOR p IN v.positions])
    FROM (SELECT *, (SELECT {'positions': list(position), 'names': list(feature_name)}
                     FROM one_hot_vocabulary) AS v
          FROM feature_matrix)
), filled AS (
    SELECT *,
           coalesce(avg(value) FILTER (split = 'train') OVER (PARTITION BY position), 0) AS center
    FROM cells
)
SELECT position, feature_name, count(*) FILTER (split = 'train' AND value IS NULL) AS missing_count,
       center,
       if(count(DISTINCT value) FILTER (split = 'train') > 1,
          stddev_pop(coalesce(value, center)) FILTER (split = 'train'), 1) AS scale,
       avg(coalesce(value - center, 0)) FILTER (split = 'holdout') / scale AS holdout_mean
FROM filled
GROUP BY position, feature_name, center
