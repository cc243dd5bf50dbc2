SELECT model, split, right_closed_bin::INTEGER AS bin,
       (right_closed_bin - 1) * 0.1::DOUBLE AS bin_lower,
       right_closed_bin * 0.1::DOUBLE AS bin_upper,
       format('[{}%, {}%)', 10 * right_closed_bin - 10, 10 * right_closed_bin) AS bin_range,
       count(*) AS n_samples, avg(p) AS mean_predicted, avg(y) AS actual_rate
FROM usable_scores
GROUP BY model, split, right_closed_bin
