SELECT m.*
FROM version_matches m
JOIN bronze_match_load b ON b.match_id = m.match_id AND b.ingested_at = m.raw_ingested_at
