-- The features that are constant, sparse or have thin levels.
-- uses: numeric_values, category_levels
SELECT feature, n, is_constant, n_set, n_set / n AS set_share, n_set / n < 0.05 AS is_sparse, smallest_level_n,
    smallest_level_n < 200 AS has_thin_level
FROM (
    SELECT name AS feature, count(*) AS n, min(value) = max(value) AS is_constant,
        count(*) FILTER (value != 0) AS n_set, NULL::BIGINT AS smallest_level_n
    FROM numeric_values
    WHERE is_feature
    GROUP BY name
    UNION ALL
    SELECT feature, count(*), min(level) = max(level),
        count(*) FILTER (IF(feature IN ('wear_name', 'fade_type'), level != 'none', level NOT IN ('0', 'false'))),
        min(level_n)
    FROM (SELECT *, count(*) OVER (PARTITION BY feature, level) AS level_n FROM category_levels)
    GROUP BY feature
)
