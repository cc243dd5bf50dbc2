SELECT regexp_extract(url, '[^/]*$') AS page_title,
       json_extract_string(body, '$.title') AS display_title,
       json_extract_string(body, '$.description') AS description,
       json_extract_string(body, '$.extract') AS extract,
       try_cast(json_extract(body, '$.coordinates.lat') AS DOUBLE) AS latitude,
       try_cast(json_extract(body, '$.coordinates.lon') AS DOUBLE) AS longitude,
       json_extract_string(body, '$.content_urls.desktop.page') AS page_url,
       content_sha256,
       response_id AS raw_response_id
FROM newest_summaries
WHERE is_valid
QUALIFY url = max(url) OVER (PARTITION BY page_title)
