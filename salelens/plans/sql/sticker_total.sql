-- Each current sale's summed sticker value.
-- uses: derived_sales
SELECT market_hash_name, paint_index, id, total_sticker_value FROM derived_sales
