SELECT model, split, sum(size)::BIGINT AS n_samples, count(*)::INTEGER AS bins_used,
       sum(gap) / sum(size) AS ece
FROM (SELECT model, split, count(*) AS size, abs(sum(y - p)) AS gap
      FROM usable_scores
      GROUP BY model, split, left_closed_bin)
GROUP BY model, split
