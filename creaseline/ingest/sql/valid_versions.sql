-- The document versions that have the shape of a match at every depth.
WITH verdicts AS (
    SELECT match_id, ingested_at,
           (json_type(info, '$.season') = 'VARCHAR'
            OR json_type(info, '$.season') LIKE '%BIGINT'
               AND try_cast(json_extract_string(info, '$.season') AS INTEGER) IS NOT NULL)
           AND json_type(info, ['$.toss.winner', '$.toss.decision', '$.outcome'])
               = ['VARCHAR', 'VARCHAR', 'OBJECT']
           AND json_type(raw_content, '$.innings') = 'ARRAY'
           AND json_array_length(info, '$.dates') >= 1
           AND json_array_length(info, '$.teams') >= 2
           AND [d FOR d IN json_extract_string(info, '$.dates[*]')
                IF NOT regexp_full_match(d, '\d{4}-\d\d-\d\d') OR try_cast(d AS DATE) IS NULL] = []
           AND [t FOR t IN json_type(info, ['$.venue', '$.city', '$.outcome.winner',
                    '$.outcome.result', '$.outcome.method', '$.outcome.eliminator'])
                IF t NOT IN ('VARCHAR', 'NULL')] = []
           AND [t FOR t IN json_type(info, ['$.officials', '$.outcome.by'])
                IF t NOT IN ('OBJECT', 'NULL')] = []
           AND [n FOR n IN json_extract(info, ['$.outcome.by.runs', '$.outcome.by.wickets'])
                IF json_type(n) <> 'NULL'
                   AND (json_type(n) NOT LIKE '%BIGINT' OR try_cast(n AS INTEGER) IS NULL)] = []
           AND [names FOR names IN json_extract(info, ['$.dates', '$.teams', '$.player_of_match',
                    '$.officials.umpires', '$.officials.tv_umpires',
                    '$.officials.reserve_umpires', '$.officials.match_referees'])
                IF json_type(names) NOT IN ('ARRAY', 'NULL')
                   OR NOT list_has_all(['VARCHAR'], json_type(names, '$[*]'))] = [] AS fits
    FROM (SELECT *, json_extract(raw_content, '$.info') AS info FROM document_versions)
    UNION ALL
    SELECT match_id, ingested_at,
           json_type(innings, '$.team') = 'VARCHAR'
           AND coalesce(json_type(innings, '$.super_over'), 'NULL') IN ('BOOLEAN', 'NULL')
           AND coalesce(json_type(innings, '$.overs'), 'NULL') IN ('ARRAY', 'NULL')
    FROM document_innings
    UNION ALL
    SELECT match_id, ingested_at,
           json_type(number) LIKE '%BIGINT' AND try_cast(number AS SMALLINT) IS NOT NULL
           AND json_type(one_over, '$.deliveries') = 'ARRAY'
           AND (super_over
                OR count(*) OVER (PARTITION BY match_id, ingested_at, innings_number, number) = 1)
    FROM (SELECT *, json_extract(one_over, '$.over') AS number FROM document_overs)
    UNION ALL
    SELECT match_id, ingested_at,
           json_type(ball, ['$.batter', '$.non_striker', '$.bowler'])
               = ['VARCHAR', 'VARCHAR', 'VARCHAR']
           AND len([n FOR n IN json_extract(ball, ['$.runs.batter', '$.runs.extras',
                                                   '$.runs.total'])
                    IF json_type(n) LIKE '%BIGINT' AND try_cast(n AS SMALLINT) IS NOT NULL]) = 3
           AND coalesce(json_type(ball, '$.extras'), 'NULL') IN ('OBJECT', 'NULL')
           AND [n FOR n IN json_extract(ball, '$.extras.*')
                IF json_type(n) NOT LIKE '%BIGINT' OR try_cast(n AS INTEGER) IS NULL] = []
           AND coalesce(json_type(ball, '$.wickets'), 'NULL') IN ('ARRAY', 'NULL')
           AND [w FOR w IN json_extract(ball, '$.wickets[*]')
                IF json_type(w, ['$.player_out', '$.kind'])
                   IS DISTINCT FROM ['VARCHAR', 'VARCHAR']] = []
    FROM document_balls
)
SELECT *
FROM document_versions
ANTI JOIN (SELECT * FROM verdicts WHERE fits IS NOT TRUE) USING (match_id, ingested_at)
