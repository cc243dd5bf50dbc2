SELECT * FROM match_flatten
UNION ALL
SELECT * EXCLUDE (parsed_at) FROM silver_matches ANTI JOIN match_flatten USING (match_id)
