-- Each target of each usable sale, under its level of each small category.
-- uses: category_levels
SELECT unnest(['target_b', 'target_c']) AS target, feature, level, unnest([target_b, target_c]) AS value
FROM category_levels
WHERE feature NOT IN ('def_index', 'paint_seed')
