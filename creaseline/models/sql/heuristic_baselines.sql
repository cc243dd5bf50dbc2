WITH rates AS (
    SELECT team, year(match_date) AS year, avg(((winner = team) IS TRUE)::INTEGER) AS rate
    FROM (SELECT *, unnest(list_distinct([team_home, team_away])) AS team FROM fact_matches)
    GROUP BY ALL
), picks AS (
    SELECT split, batting_first_won, unnest(['batting_second', 'previous_year']) AS baseline,
           unnest([false, (own.rate > other.rate) IS TRUE]) AS pick
    FROM labelled_matches
    LEFT JOIN rates own ON own.year = year(match_date) - 1 AND own.team = batting_first
    LEFT JOIN rates other ON other.year = year(match_date) - 1
         AND other.team = if(batting_first = team_home, team_away, team_home)
)
SELECT baseline, split, count(*) AS n_samples, avg((pick = batting_first_won)::INTEGER) AS accuracy
FROM picks
GROUP BY ALL
