WITH sorted AS (
    SELECT model, split, list(p ORDER BY p) AS scores, count(*) - 1 AS last
    FROM usable_scores
    GROUP BY ALL
), cut AS (
    SELECT model, split,
           [scores[fifths // 5 + 1]
            + fifths % 5 / 5 * (scores[(fifths + 4) // 5 + 1] - scores[fifths // 5 + 1])
            FOR fifths IN [last, 2 * last, 3 * last, 4 * last]] AS edges
    FROM sorted
)
SELECT model, split, bin, count(*) AS n_samples, avg(p) AS mean_predicted, avg(y) AS actual_rate
FROM (SELECT *, (1 + len([edge FOR edge IN edges IF edge < p]))::INTEGER AS bin
      FROM usable_scores
      JOIN cut USING (model, split))
GROUP BY model, split, bin
