SELECT match_id, label,
       (ntile(3) OVER (PARTITION BY label ORDER BY match_date, match_id))::INTEGER AS fold
FROM labelled_matches
WHERE split = 'train'
