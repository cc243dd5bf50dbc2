WITH kept AS (
    SELECT fixture_id, fetched_at, status
    FROM fixture_sightings
    QUALIFY row_number() OVER (PARTITION BY fixture_id, fetched_at
                               ORDER BY response_id DESC, place DESC) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY fetched_at)
              - row_number() OVER (PARTITION BY fixture_id, status ORDER BY fetched_at) AS island
    FROM kept
)
SELECT fixture_id, status, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY fixture_id ORDER BY min(fetched_at)) AS valid_to,
       count(*) AS sightings
FROM islands
GROUP BY fixture_id, status, island
