-- The current version of every sale.
SELECT *
FROM sale_versions
QUALIFY row_number() OVER (
    PARTITION BY market_hash_name, paint_index, id
    ORDER BY _ingested_at DESC, _snapshot_date DESC, price DESC, ref_base_price DESC, ref_predicted_price DESC,
        sold_at DESC, def_index DESC, paint_seed DESC, float_value DESC, is_stattrak DESC, is_souvenir DESC,
        rarity DESC, wear_name DESC,
        -- Within a list, DuckDB sorts nulls highest; the flags make them lowest.
        list_transform(stickers, lambda s: row(
            s IS NOT NULL, s.sticker_id IS NOT NULL, s.sticker_id, s.slot IS NOT NULL, s.slot, s.name IS NOT NULL,
            s.name, s.ref_price IS NOT NULL, s.ref_price, s.ref_qty IS NOT NULL, s.ref_qty
        )) DESC,
        keychain_id DESC NULLS LAST, keychain_pattern DESC NULLS LAST, keychain_name DESC NULLS LAST,
        keychain_ref_price DESC NULLS LAST, fade_pct DESC NULLS LAST, fade_rank DESC NULLS LAST,
        fade_type DESC NULLS LAST, blue_gem DESC NULLS LAST, ref_float_factor DESC, ref_quantity DESC,
        ref_keychain_price DESC
) = 1
