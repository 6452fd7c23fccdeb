-- Each place in a sale record ('#' is any list position), its kind, and whether it may be absent or null.
SELECT *
FROM (VALUES
    ('id', 'text', 'required'), ('sold_at', 'time', 'required'), ('price', 'i32', 'required'),
    ('item', 'object', 'required'), ('reference', 'object', 'nullable'),
    ('item.market_hash_name', 'text', 'required'), ('item.def_index', 'u16', 'required'),
    ('item.paint_index', 'u16', 'required'), ('item.paint_seed', 'u32', 'required'),
    ('item.float_value', 'f32', 'required'), ('item.is_stattrak', 'flag', 'required'),
    ('item.is_souvenir', 'flag', 'required'), ('item.rarity', 'u8', 'required'),
    ('item.wear_name', 'text', 'required'), ('item.stickers', 'list', 'optional'),
    ('item.keychains', 'list', 'optional'), ('item.fade', 'object', 'nullable'),
    ('item.blue_gem', 'object', 'nullable'),
    ('item.stickers.#', 'object', 'required'), ('item.stickers.#.stickerId', 'u32', 'required'),
    ('item.stickers.#.slot', 'u8', 'required'), ('item.stickers.#.name', 'text', 'required'),
    ('item.stickers.#.reference', 'object', 'nullable'), ('item.stickers.#.reference.price', 'i32', 'required'),
    ('item.stickers.#.reference.quantity', 'u32', 'required'),
    ('item.keychains.#', 'object', 'required'), ('item.keychains.#.stickerId', 'u32', 'required'),
    ('item.keychains.#.slot', 'u8', 'required'), ('item.keychains.#.name', 'text', 'required'),
    ('item.keychains.#.reference', 'object', 'nullable'), ('item.keychains.#.reference.price', 'i32', 'required'),
    ('item.keychains.#.reference.quantity', 'u32', 'required'), ('item.keychains.#.pattern', 'u32', 'nullable'),
    ('item.fade.percentage', 'f32', 'required'), ('item.fade.rank', 'u32', 'required'),
    ('item.fade.type', 'text', 'required'),
    ('reference.base_price', 'i32', 'required'), ('reference.float_factor', 'f32', 'optional'),
    ('reference.predicted_price', 'i32', 'required'), ('reference.quantity', 'u32', 'required'),
    ('reference.keychain_price', 'i32', 'optional')
) AS layout (place, kind, presence)
