-- Each current sale's sticker value over its base price.
-- uses: derived_sales
SELECT market_hash_name, paint_index, id, sticker_to_base_ratio FROM derived_sales
