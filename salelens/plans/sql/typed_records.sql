-- The records without a violation, with their values converted.
-- uses: feed_records, validate_contract
WITH valid AS (
    SELECT *, record ->> '$.sold_at' AS time_text,
        [
            IF(text IN ('true', 'false'), (text = 'true')::DOUBLE, try_cast(text AS DOUBLE))
            FOR text IN record ->> [
                '$.price', '$.item.def_index', '$.item.paint_index', '$.item.paint_seed', '$.item.float_value',
                '$.item.rarity', '$.item.keychains[0].stickerId', '$.item.keychains[0].pattern',
                '$.item.keychains[0].reference.price', '$.item.fade.percentage', '$.item.fade.rank',
                '$.reference.base_price', '$.reference.float_factor', '$.reference.predicted_price',
                '$.reference.quantity', '$.reference.keychain_price'
            ]
        ] AS numbers,
        [
            lower(text) IN ('t', 'true', 'y', 'yes', 'on') OR try_cast(text AS DOUBLE) IS NOT DISTINCT FROM 1
            FOR text IN record ->> ['$.item.is_stattrak', '$.item.is_souvenir']
        ] AS flags,
        [
            {
                name: sticker ->> '$.name',
                numbers: [
                    IF(text IN ('true', 'false'), (text = 'true')::DOUBLE, try_cast(text AS DOUBLE))
                    FOR text IN sticker ->> ['$.stickerId', '$.slot', '$.reference.price', '$.reference.quantity']
                ]
            }
            FOR sticker IN json_extract(record, '$.item.stickers[*]')
        ] AS applied
    FROM feed_records ANTI JOIN validate_contract USING (response_id, pos)
)
SELECT response_id, pos, record ->> '$.id' AS id,
    (
        regexp_extract(time_text, '^.{19}(\.\d{1,6})?')::TIMESTAMP
        - coalesce(try_cast(regexp_extract(time_text, '\+(\d\d:\d\d)$', 1) || ':00' AS INTERVAL), INTERVAL 0 DAY)
        + coalesce(try_cast(regexp_extract(time_text, '-(\d\d:\d\d)$', 1) || ':00' AS INTERVAL), INTERVAL 0 DAY)
    ) AT TIME ZONE 'UTC' AS sold_at,
    numbers[1]::INT AS price, record ->> '$.item.market_hash_name' AS market_hash_name, numbers[2]::INT AS def_index,
    numbers[3]::INT AS paint_index, numbers[4]::BIGINT AS paint_seed, numbers[5] AS float_value,
    flags[1] AS is_stattrak, flags[2] AS is_souvenir, numbers[6]::SMALLINT AS rarity,
    record ->> '$.item.wear_name' AS wear_name,
    [
        {
            sticker_id: s.numbers[1]::BIGINT, slot: s.numbers[2]::SMALLINT, name: s.name,
            ref_price: coalesce(s.numbers[3], 0)::INT, ref_qty: coalesce(s.numbers[4], 0)::BIGINT
        }
        FOR s IN applied
    ] AS stickers,
    numbers[7]::BIGINT AS keychain_id, numbers[8]::BIGINT AS keychain_pattern,
    record ->> '$.item.keychains[0].name' AS keychain_name, numbers[9]::INT AS keychain_ref_price,
    numbers[10] AS fade_pct, numbers[11]::BIGINT AS fade_rank, record ->> '$.item.fade.type' AS fade_type,
    nullif(record ->> '$.item.blue_gem', '{}') AS blue_gem, numbers[12]::INT AS ref_base_price,
    numbers[13] AS ref_float_factor, numbers[14]::INT AS ref_predicted_price, numbers[15]::BIGINT AS ref_quantity,
    IF(ref_base_price IS NULL, NULL, coalesce(numbers[16], 0)::INT) AS ref_keychain_price,
    date_trunc('millisecond', fetched_at) AS _ingested_at, run_date AS _snapshot_date,
    coalesce(json_array_length(record, '$.item.keychains'), 0)::INT AS n_keychains,
    list_count([s.numbers[3] FOR s IN applied]) AS n_priced_stickers
FROM valid
