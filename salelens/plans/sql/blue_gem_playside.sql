-- Each current sale's pattern JSON and blue-gem score.
-- uses: derived_sales
SELECT market_hash_name, paint_index, id, blue_gem, blue_gem_playside FROM derived_sales
