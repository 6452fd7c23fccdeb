-- The sales that pass the price check.
-- uses: priced_sales
SELECT market_hash_name, paint_index, id, price, ref_base_price, ref_predicted_price FROM priced_sales
