-- The current sales whose three prices are positive.
-- uses: derived_sales
SELECT * FROM derived_sales WHERE price > 0 AND ref_base_price > 0 AND ref_predicted_price > 0
