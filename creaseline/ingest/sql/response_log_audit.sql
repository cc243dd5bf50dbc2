WITH fetches AS (
    SELECT *, status_code = 200 AND response_body IS NOT NULL AS is_usable,
           lag(content_sha256) OVER (PARTITION BY source, url, is_usable
                                     ORDER BY fetched_at, response_id) AS previous
    FROM http_responses
)
SELECT source, regexp_extract(url, '^[^?#]*') AS endpoint,
       count(*) AS responses,
       count(*) FILTER (is_usable) AS usable,
       count(DISTINCT content_sha256) FILTER (is_usable) AS distinct_contents,
       count(*) FILTER (is_usable AND content_sha256 <> previous) AS content_changes,
       min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at
FROM fetches
GROUP BY ALL
