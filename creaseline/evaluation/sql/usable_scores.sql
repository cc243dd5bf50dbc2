SELECT model, split, match_date, predicted_probability AS p, actual_outcome AS y,
       ((p >= 0.5) = (y = 1))::INTEGER AS correct, (p - y) ^ 2 AS squared_error,
       1 + len([i FOR i IN range(1, 10) IF i * 0.1::DOUBLE <= predicted_probability])
           AS left_closed_bin,
       1 + len([i FOR i IN range(1, 10) IF i * 0.1::DOUBLE < predicted_probability])
           AS right_closed_bin
FROM prediction_log
WHERE predicted_probability BETWEEN 0 AND 1 AND actual_outcome IN (0, 1)
