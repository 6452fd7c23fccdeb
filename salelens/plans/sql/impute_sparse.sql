-- The optional features with their gaps filled.
-- uses: derived_sales
SELECT market_hash_name, paint_index, id, fade_pct, fade_rank, fade_type, keychain_ref_price FROM derived_sales
