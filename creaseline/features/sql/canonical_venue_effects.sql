WITH titled AS (
    SELECT *, (SELECT page_title FROM venue_aliases WHERE venue_alias = f.venue
               ORDER BY entry_id DESC LIMIT 1) AS page_title
    FROM fact_matches f
)
SELECT t.match_id, t.match_date, t.page_title, count(past.match_id) AS ground_matches_played,
       count(*) FILTER (past.batting_first_won) / nullif(count(past.match_id), 0)
           AS ground_bat_first_win_rate
FROM titled t
LEFT JOIN titled past ON past.page_title = t.page_title AND past.match_date < t.match_date
GROUP BY ALL
