WITH runs AS (
    SELECT team_canonical, min(team_short_name) AS team_short_name, listed_at AS valid_from
    FROM team_listings
    GROUP BY ALL
), changes AS (
    SELECT *
    FROM runs
    WINDOW team AS (PARTITION BY team_canonical ORDER BY valid_from)
    QUALIFY row_number() OVER team = 1
            OR team_short_name IS DISTINCT FROM lag(team_short_name) OVER team
)
SELECT *, lead(valid_from) OVER (PARTITION BY team_canonical ORDER BY valid_from) AS valid_to
FROM changes
