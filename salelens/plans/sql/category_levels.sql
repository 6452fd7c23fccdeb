-- Every categorical feature of every usable sale, as text, with the sale's targets.
-- uses: usable_sales
UNPIVOT (
    SELECT market_hash_name, paint_index, id, target_b, target_c,
        COLUMNS(['def_index', 'paint_seed', 'wear_name', 'fade_type', 'is_stattrak', 'is_souvenir', 'rarity'])::VARCHAR
    FROM usable_sales
) ON COLUMNS(* EXCLUDE (market_hash_name, paint_index, id, target_b, target_c)) INTO NAME feature VALUE level
