SELECT * REPLACE (position - min(position) OVER () + 1 AS position)
FROM (SELECT * FROM match_listing ORDER BY position DESC LIMIT 20)
