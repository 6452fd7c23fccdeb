-- The loaded records and their prices.
-- uses: flat_sales
SELECT response_id, pos, market_hash_name, paint_index, id, price, ref_base_price, ref_predicted_price FROM flat_sales
