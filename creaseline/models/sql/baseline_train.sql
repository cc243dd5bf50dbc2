SELECT split, prior, count(*) AS n_samples,
       avg(((prior >= 0.5) = batting_first_won)::INTEGER) AS accuracy,
       avg(-ln(least(greatest(if(label = 1, prior, 1 - prior), 2 ^ (-52)), 1 - 2 ^ (-52))))
           AS log_loss,
       avg((prior - label) ^ 2) AS brier_score,
       if(count(DISTINCT label) = 2, 0.5, NULL)::DOUBLE AS roc_auc
FROM (SELECT *, avg(label) FILTER (split = 'train') OVER () AS prior FROM labelled_matches)
WHERE prior IS NOT NULL
GROUP BY split, prior
