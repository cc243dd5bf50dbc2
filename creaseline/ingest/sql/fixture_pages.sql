SELECT response_id, fetched_at, json_extract(body, '$.data[*]') AS elements, coalesce(
    json_type(body, '$.status') = 'VARCHAR'
    AND coalesce(json_type(body, '$.data'), 'NULL') IN ('ARRAY', 'NULL')
    AND [e FOR e IN json_extract(body, '$.data[*]') IF (
        json_type(e, ['$.id', '$.name', '$.date']) = ['VARCHAR', 'VARCHAR', 'VARCHAR']
        AND list_has_all(['VARCHAR', 'NULL'], json_type(
            e, ['$.dateTimeGMT', '$.venue', '$.status', '$.matchType', '$.series_id']))
        AND list_has_all(['BOOLEAN', 'NULL'], json_type(e, ['$.matchStarted', '$.matchEnded']))
        AND coalesce(json_type(e, '$.teams'), 'NULL') IN ('ARRAY', 'NULL')
        AND list_has_all(['VARCHAR'], json_type(e, '$.teams[*]'))
    ) IS NOT TRUE] = [], false) AS is_valid
FROM (SELECT *, try_cast(response_body AS JSON) AS body
      FROM http_responses
      WHERE source = 'fixture_feed' AND status_code = 200 AND response_body IS NOT NULL)
