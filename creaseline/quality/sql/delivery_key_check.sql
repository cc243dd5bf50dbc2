SELECT match_id, innings, balls, repeated_keys,
       len([n FOR n IN range(list_max(overs) + 1) IF n NOT IN overs]) AS missing_overs, missing_balls
FROM (
    SELECT match_id, innings, list(over_number) AS overs, sum(len(bowled))::BIGINT AS balls,
           sum(len([n FOR n IN map_values(list_histogram(bowled)) IF n > 1]))::BIGINT
               AS repeated_keys,
           sum(len([n FOR n IN range(1, list_max(bowled) + 1) IF n NOT IN bowled]))::BIGINT
               AS missing_balls
    FROM (SELECT match_id, innings, over_number, list(ball_in_over) AS bowled
          FROM silver_deliveries GROUP BY ALL)
    GROUP BY ALL)
