-- The streamed merge ends with the same sales as the one made in a batch.
-- uses: sales_upsert
SELECT * EXCLUDE (action) FROM sales_upsert
