-- The priced sales of the accepted responses. The JSON text in blue_gem can be spelled in other ways.
-- uses: typed_records
SELECT * EXCLUDE (n_keychains, n_priced_stickers) REPLACE (
        float_value::FLOAT AS float_value, fade_pct::FLOAT AS fade_pct,
        coalesce(ref_float_factor, 0)::FLOAT AS ref_float_factor
    )
FROM typed_records ANTI JOIN validate_contract USING (response_id)
WHERE ref_base_price IS NOT NULL
