SELECT page_title, count(DISTINCT entry_id) AS entries,
       CASE bool_or(is_valid) WHEN true THEN 'loaded' WHEN false THEN 'invalid' ELSE 'missing' END
           AS status,
       max(fetched_at) AS last_fetched_at
FROM venue_aliases
LEFT JOIN newest_summaries ON regexp_extract(url, '[^/]*$') = page_title
WHERE venue_alias IS NOT NULL AND page_title IS NOT NULL
GROUP BY page_title
