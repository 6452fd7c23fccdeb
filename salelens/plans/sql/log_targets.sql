-- Both targets of each usable sale.
-- uses: usable_sales
SELECT market_hash_name, paint_index, id, target_b, target_c FROM usable_sales
