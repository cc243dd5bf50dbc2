SELECT model, n_samples, accuracy, brier_score, brier_score - 0.25 AS brier_vs_even,
       (SELECT sum(b.n_samples * abs(mean_predicted - actual_rate)) FROM reliability_bins b
        WHERE b.model = m.model AND b.split = m.split) / n_samples AS ece
FROM prediction_metrics m
WHERE split = 'holdout'
