-- The ROC area is the rank-sum statistic, with tied scores sharing their mean rank.
SELECT model, split, count(*) AS n_samples, avg(correct) AS accuracy,
       avg(-ln(if(y = 1, clipped, 1 - clipped))) AS log_loss, avg(squared_error) AS brier_score,
       (sum(y * mean_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS roc_auc
FROM (SELECT *, least(greatest(p, 2 ^ (-52)), 1 - 2 ^ (-52)) AS clipped,
             (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
      FROM usable_scores
      WINDOW by_score AS (PARTITION BY model, split ORDER BY p))
GROUP BY model, split
