SELECT match_id, (row_number() OVER (ORDER BY match_id))::INTEGER AS position,
       match_id IN (SELECT match_id FROM match_flatten) AS is_valid,
       (SELECT count(*) FROM deliveries_explode d WHERE d.match_id = b.match_id) AS deliveries
FROM bronze_match_load b
QUALIFY position <= 100
