-- The fade score of each loaded sale.
-- uses: flat_sales
SELECT response_id, pos, fade_pct, fade_rank, fade_type FROM flat_sales
