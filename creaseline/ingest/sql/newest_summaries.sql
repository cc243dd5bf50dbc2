SELECT *, coalesce(
    json_type(body, '$.title') = 'VARCHAR'
    AND [t FOR t IN json_type(body, ['$.description', '$.extract'])
         IF t NOT IN ('VARCHAR', 'NULL')] = []
    AND (coalesce(json_type(body, '$.coordinates'), 'NULL') = 'NULL'
         OR len([t FOR t IN json_type(body, ['$.coordinates.lat', '$.coordinates.lon'])
                 IF t IN ('DOUBLE', 'BIGINT', 'UBIGINT')]) = 2)
    AND (coalesce(json_type(body, '$.content_urls'), 'NULL') = 'NULL'
         OR json_type(body, '$.content_urls.desktop.page') = 'VARCHAR'), false) AS is_valid
FROM (SELECT *, try_cast(response_body AS JSON) AS body
      FROM http_responses
      WHERE source = 'venue_pages' AND status_code = 200 AND response_body IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1)
