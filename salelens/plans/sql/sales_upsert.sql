-- The current sales among stored and landed rows, with what the merge did to each.
-- uses: flat_sales
SELECT market_hash_name, paint_index, id, sold_at, price, ref_base_price, ref_predicted_price, ref_quantity,
    _ingested_at, _snapshot_date,
    CASE
        WHEN max(stored_at) OVER sale IS NULL THEN 'inserted'
        WHEN _ingested_at > max(stored_at) OVER sale THEN 'updated'
        ELSE 'kept'
    END AS action
FROM (SELECT *, _ingested_at AS stored_at FROM sale_versions UNION ALL BY NAME SELECT * FROM flat_sales)
WINDOW sale AS (PARTITION BY market_hash_name, paint_index, id)
QUALIFY row_number() OVER (
    sale ORDER BY _ingested_at DESC, _snapshot_date DESC, price DESC, ref_base_price DESC, ref_predicted_price DESC,
        sold_at DESC, def_index DESC, paint_seed DESC, float_value DESC, is_stattrak DESC, is_souvenir DESC,
        rarity DESC, wear_name DESC,
        list_transform(stickers, lambda s: row(
            s IS NOT NULL, s.sticker_id IS NOT NULL, s.sticker_id, s.slot IS NOT NULL, s.slot, s.name IS NOT NULL,
            s.name, s.ref_price IS NOT NULL, s.ref_price, s.ref_qty IS NOT NULL, s.ref_qty
        )) DESC,
        keychain_id DESC NULLS LAST, keychain_pattern DESC NULLS LAST, keychain_name DESC NULLS LAST,
        keychain_ref_price DESC NULLS LAST, fade_pct DESC NULLS LAST, fade_rank DESC NULLS LAST,
        fade_type DESC NULLS LAST, blue_gem DESC NULLS LAST, ref_float_factor DESC, ref_quantity DESC
) = 1
