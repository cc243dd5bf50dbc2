SELECT *,
       json_extract_string(element, '$.id') AS fixture_id,
       json_extract_string(element, '$.name') AS match_name,
       json_extract_string(element, '$.status') AS status,
       regexp_matches(lower(match_name), 'veldmar crown league|vcl ') AS is_league
FROM (SELECT response_id, fetched_at, unnest(elements) AS element,
             generate_subscripts(elements, 1) AS place
      FROM fixture_pages
      WHERE is_valid)
