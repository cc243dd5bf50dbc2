SELECT *
FROM (SELECT model AS run_name, split,
             unnest(['n_samples', 'accuracy', 'log_loss', 'brier_score', 'roc_auc']) AS metric,
             unnest([n_samples, accuracy, log_loss, brier_score, roc_auc]) AS value
      FROM prediction_metrics)
WHERE value IS NOT NULL
