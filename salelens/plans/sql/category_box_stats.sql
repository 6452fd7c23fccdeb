-- Quartiles, whiskers and outliers of each target per level.
-- uses: targets_by_level
SELECT target, feature, level, count(*) AS n, least(q1, min(value) FILTER (value >= low_fence)) AS whisker_low,
    q1, median, q3, greatest(q3, max(value) FILTER (value <= high_fence)) AS whisker_high,
    count(*) FILTER (value < low_fence OR value > high_fence) AS n_outliers
FROM targets_by_level
JOIN (
    SELECT target, feature, level, quantile_cont(value, 0.25) AS q1, median(value) AS median,
        quantile_cont(value, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM targets_by_level
    GROUP BY target, feature, level
) USING (target, feature, level)
GROUP BY target, feature, level, q1, median, q3
