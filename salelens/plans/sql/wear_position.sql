-- Each current sale's position in its wear bucket.
-- uses: derived_sales
SELECT market_hash_name, paint_index, id, wear_name, float_value, float_position_in_bucket FROM derived_sales
