-- Each usable sale's side.
-- uses: split_sales
SELECT market_hash_name, paint_index, id, sold_at, side FROM split_sales
