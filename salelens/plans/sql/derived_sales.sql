-- Every current sale with its ratios and features, usable or not.
-- uses: sales_latest
SELECT * EXCLUDE (playside) REPLACE (
        coalesce(fade_pct, 0) AS fade_pct, coalesce(fade_rank, 0) AS fade_rank,
        coalesce(fade_type, 'none') AS fade_type, coalesce(keychain_ref_price, 0) AS keychain_ref_price
    ),
    price / nullif(ref_base_price, 0) AS ratio_b,
    price / nullif(ref_predicted_price, 0) AS ratio_c,
    CASE wear_name
        WHEN 'Factory New' THEN float_value::DOUBLE / 0.07
        WHEN 'Minimal Wear' THEN (float_value::DOUBLE - 0.07) / 0.08
        WHEN 'Field-Tested' THEN (float_value::DOUBLE - 0.15) / 0.23
        WHEN 'Well-Worn' THEN (float_value::DOUBLE - 0.38) / 0.07
        WHEN 'Battle-Scarred' THEN (float_value::DOUBLE - 0.45) / 0.55
        ELSE 0
    END AS float_position_in_bucket,
    len(stickers)::INT AS n_stickers,
    coalesce(list_sum([s.ref_price FOR s IN stickers]), 0)::BIGINT AS total_sticker_value,
    coalesce(list_max([s.ref_price FOR s IN stickers]), 0) AS max_sticker_value,
    total_sticker_value / nullif(ref_base_price, 0) AS sticker_to_base_ratio,
    CASE
        WHEN json_type(playside) = 'BOOLEAN' THEN (playside::VARCHAR = 'true')::DOUBLE
        WHEN regexp_full_match(playside ->> '$', '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            AND isfinite(try_cast(playside ->> '$' AS DOUBLE)) THEN try_cast(playside ->> '$' AS DOUBLE)
        ELSE 0
    END AS blue_gem_playside,
    (sold_at AT TIME ZONE 'UTC')::DATE AS sold_date,
    (year(sold_date) * 100 + month(sold_date))::INT AS sold_month
FROM (SELECT *, try_cast(blue_gem AS JSON) -> '$.playside_blue' AS playside FROM sales_latest)
