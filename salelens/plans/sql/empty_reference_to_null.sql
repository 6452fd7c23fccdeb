-- Whether each valid record has reference prices.
-- uses: typed_records
SELECT response_id, pos, ref_base_price IS NOT NULL AS has_reference FROM typed_records
