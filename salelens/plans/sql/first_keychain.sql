-- The stored keychain of each loaded sale.
-- uses: flat_sales
SELECT response_id, pos, keychain_id, keychain_pattern, keychain_name, keychain_ref_price FROM flat_sales
