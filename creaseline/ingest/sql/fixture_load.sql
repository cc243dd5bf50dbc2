WITH latest AS (
    SELECT *,
           [regexp_extract(t, '^(\d{4}-\d\d-\d\d)'
                              || '(?:[T ]((?:[01]\d|2[0-3]):\d\d(?::\d\d(?:\.\d+)?)?)'
                              || '(?:Z|([+-])(\d\d):(\d\d))?)?$',
                           ['day', 'clock', 'sign', 'hours', 'minutes'])
            FOR t IN json_extract_string(element, ['$.dateTimeGMT', '$.date'])] AS times
    FROM fixture_sightings
    QUALIFY row_number() OVER (PARTITION BY fixture_id
                               ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
)
SELECT fixture_id, match_name,
       json_extract_string(element, '$.matchType') AS match_type,
       status,
       json_extract_string(element, '$.venue') AS venue,
       timezone('UTC', list_any_value(
           [try_cast(t.day AS DATE) + try_cast(coalesce(nullif(t.clock, ''), '00:00') AS TIME)
            - to_minutes(coalesce(60 * try_cast(t.sign || t.hours AS INTEGER)
                                  + try_cast(t.sign || t.minutes AS INTEGER), 0))
            FOR t IN times])) AS match_date,
       regexp_replace(regexp_extract(match_name, '[^,]*$'),
                      '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS series_name,
       json_extract_string(element, '$.teams[0]') AS team_1,
       json_extract_string(element, '$.teams[1]') AS team_2,
       is_league,
       response_id AS raw_response_id
FROM latest
