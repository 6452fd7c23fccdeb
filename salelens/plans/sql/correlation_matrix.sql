-- Covariance and correlation of each ordered pair of numeric features and targets.
-- uses: numeric_values
WITH names AS (
    SELECT [
        'float_value', 'float_position_in_bucket', 'n_stickers', 'total_sticker_value', 'max_sticker_value',
        'sticker_to_base_ratio', 'fade_pct', 'fade_rank', 'blue_gem_playside', 'keychain_ref_price',
        'target_b', 'target_c'
    ] AS listed
), measured AS (
    SELECT x.name AS feature_x, y.name AS feature_y, count(*) AS n,
        min(x.value) < max(x.value) AND min(y.value) < max(y.value) AS both_vary,
        IF(both_vary OR n < 2, covar_samp(x.value, y.value), 0) AS covariance,
        IF(both_vary, corr(x.value, y.value), NULL) AS r
    FROM numeric_values AS x JOIN numeric_values AS y USING (market_hash_name, paint_index, id)
    GROUP BY x.name, y.name
)
SELECT feature_x, feature_y, coalesce(n, 0) AS n, covariance, r
FROM (SELECT feature_x, unnest(listed) AS feature_y FROM (SELECT unnest(listed) AS feature_x, listed FROM names))
LEFT JOIN measured USING (feature_x, feature_y)
