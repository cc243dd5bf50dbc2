SELECT (row_number() OVER (ORDER BY round(brier_score, 9), model))::INTEGER AS position,
       model, n_samples, brier_score, accuracy
FROM prediction_metrics
WHERE split = 'val'
QUALIFY position <= 10
