-- The loaded values of the keys that a record may leave out.
-- uses: flat_sales
SELECT response_id, pos, len(stickers)::INT AS n_stickers, ref_float_factor, ref_keychain_price FROM flat_sales
