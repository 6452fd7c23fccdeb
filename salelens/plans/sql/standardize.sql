-- The model inputs, scaled by the training side's mean and population standard deviation.
-- uses: input_values, temporal_split
WITH sided AS (
    SELECT * FROM input_values JOIN temporal_split USING (market_hash_name, paint_index, id)
), scaled AS (
    SELECT market_hash_name, paint_index, id, side, feature, (value - mean) / std AS value
    FROM sided
    JOIN (
        SELECT feature, avg(value) AS mean, IF(min(value) = max(value), 1, stddev_pop(value)) AS std
        FROM sided
        WHERE side = 'train'
        GROUP BY ALL
    ) USING (feature)
)
PIVOT scaled ON feature IN (
    'float_value', 'float_position_in_bucket', 'n_stickers', 'total_sticker_value', 'sticker_to_base_ratio',
    'fade_pct', 'fade_rank', 'blue_gem_playside', 'keychain_ref_price', 'is_stattrak', 'is_souvenir'
) USING first(value)
