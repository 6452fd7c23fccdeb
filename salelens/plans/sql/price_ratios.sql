-- Both ratios of each current sale.
-- uses: derived_sales
SELECT market_hash_name, paint_index, id, ratio_b, ratio_c FROM derived_sales
