SELECT venue_alias, page_title, has_venue, bool_and(has_venue) OVER () AS published
FROM (SELECT *, EXISTS (SELECT 1 FROM venue_load v WHERE v.page_title = a.page_title) AS has_venue
      FROM venue_aliases a
      WHERE venue_alias IS NOT NULL)
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY venue_alias)
