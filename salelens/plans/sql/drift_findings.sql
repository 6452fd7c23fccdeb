-- One row per record and kind of schema drift in it.
-- uses: feed_records
WITH objects AS (
    SELECT *, unnest(['', 'item.', 'reference.']) AS prefix, unnest(['$', '$.item', '$.reference']) AS selector,
        unnest([
            ['id', 'sold_at', 'price', 'item', 'reference'],
            ['market_hash_name', 'def_index', 'paint_index', 'paint_seed', 'float_value', 'is_stattrak',
                'is_souvenir', 'rarity', 'wear_name'],
            ['base_price', 'float_factor', 'predicted_price', 'quantity']
        ]) AS expected
    FROM feed_records
)
SELECT response_id, run_date, fetched_at, prefix || name AS path, 'missing' AS code
FROM (SELECT *, unnest(expected) AS name FROM objects WHERE json_type(record, selector) = 'OBJECT')
WHERE NOT list_contains(json_keys(record, selector), name)
UNION ALL
SELECT response_id, run_date, fetched_at, replace(selector, '$.', ''), 'not_object'
FROM objects
WHERE json_type(record, selector) != 'OBJECT'
UNION ALL
SELECT response_id, run_date, fetched_at, 'item.stickers.reference.price', 'not_integer'
FROM feed_records
WHERE list_bool_or([
    len(json_keys(sticker, '$.reference')) > 0 AND coalesce(json_type(sticker, '$.reference.price'), '') NOT LIKE '%INT'
    FOR sticker IN json_extract(record, '$.item.stickers[*]')
])
