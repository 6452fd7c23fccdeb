-- The distinct values of each categorical feature.
-- uses: category_levels
SELECT feature, count(DISTINCT level) AS n_distinct
FROM unnest(['def_index', 'paint_seed', 'wear_name', 'fade_type', 'is_stattrak', 'is_souvenir', 'rarity'])
    AS listed (feature)
LEFT JOIN category_levels USING (feature)
GROUP BY ALL
