-- Every well-formed version of every match file.
SELECT DISTINCT left(file_name, length(file_name) - 5) AS match_id, raw_content, ingested_at
FROM match_files
WHERE ends_with(file_name, '.json') AND json_valid(raw_content)
  -- json_valid also lets trailing commas, NaN and Infinity through.
  AND NOT regexp_matches(regexp_replace(raw_content, '"(\\.|[^"\\])*"', '""', 'g'),
                         '(?i),\s*[\]}]|nan|inf')
