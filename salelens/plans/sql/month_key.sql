-- The month of each current sale.
-- uses: derived_sales
SELECT market_hash_name, paint_index, id, sold_at, sold_month FROM derived_sales
