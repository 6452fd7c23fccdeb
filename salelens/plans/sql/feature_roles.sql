-- The feature table in long form, with the role of each column.
-- uses: numeric_values, category_levels
SELECT market_hash_name, paint_index, id, name AS feature, IF(is_feature, 'numeric', 'target') AS role, value,
    NULL::VARCHAR AS level
FROM numeric_values
WHERE name NOT IN ('ratio_b', 'ratio_c')
UNION ALL
SELECT market_hash_name, paint_index, id, feature,
    IF(feature IN ('def_index', 'paint_seed'), 'large_category', 'small_category'), NULL, level
FROM category_levels
