-- The sales that pass the outlier cut.
-- uses: usable_sales
SELECT market_hash_name, paint_index, id, ratio_b, ratio_c FROM usable_sales
