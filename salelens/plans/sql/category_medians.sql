-- The levels of each small category, ranked by each target's median.
-- uses: targets_by_level
SELECT target, feature, level, count(*) AS n, median(value) AS median,
    (row_number() OVER (PARTITION BY target, feature ORDER BY median(value) DESC, level))::INT AS rank
FROM targets_by_level
GROUP BY target, feature, level
