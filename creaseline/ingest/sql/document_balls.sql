SELECT * EXCLUDE (items), unnest(items) AS ball, generate_subscripts(items, 1) AS ball_number
FROM (SELECT * EXCLUDE (one_over), json_extract_string(one_over, '$.over') AS over_number,
             json_extract(one_over, '$.deliveries[*]') AS items
      FROM document_overs)
