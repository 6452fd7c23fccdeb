-- The instant of each loaded sale.
-- uses: flat_sales
SELECT response_id, pos, sold_at FROM flat_sales
