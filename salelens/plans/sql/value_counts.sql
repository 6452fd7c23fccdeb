-- Ranked level counts of the small categories and of the 20 most frequent weapon types.
-- uses: category_levels
SELECT feature, level, count(*) AS n, (row_number() OVER (PARTITION BY feature ORDER BY n DESC, level))::INT AS rank
FROM category_levels
WHERE feature != 'paint_seed'
GROUP BY feature, level
QUALIFY feature != 'def_index' OR rank <= 20
