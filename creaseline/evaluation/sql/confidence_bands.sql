SELECT model, split,
       ['low', 'medium', 'high'][1 + (abs(p - 0.5) >= 0.1::DOUBLE)::INTEGER
                                   + (abs(p - 0.5) >= 0.2::DOUBLE)::INTEGER] AS confidence,
       count(*) AS n_samples, avg(greatest(p, 1 - p)) AS mean_favourite_probability,
       avg(correct) AS accuracy
FROM usable_scores
GROUP BY ALL
