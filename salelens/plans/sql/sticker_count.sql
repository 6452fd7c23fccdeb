-- Each current sale's number of stickers.
-- uses: derived_sales
SELECT market_hash_name, paint_index, id, n_stickers FROM derived_sales
