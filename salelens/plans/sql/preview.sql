-- The first five current sales by key.
-- uses: sales_latest
SELECT * FROM sales_latest ORDER BY market_hash_name, paint_index, id LIMIT 5
