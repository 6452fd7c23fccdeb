-- The value of each current sale's dearest sticker.
-- uses: derived_sales
SELECT market_hash_name, paint_index, id, max_sticker_value FROM derived_sales
