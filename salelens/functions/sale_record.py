"""Schema of a sale record in the feed. Integer ranges match the sales table's columns."""

from salelens.functions.layout import (
    RawJsonObject,
    Field,
    JsonBoolean,
    JsonArray,
    JsonNumber,
    Object,
    Presence,
    JsonString,
    JsonTimestamp,
)

TEXT = JsonString()
FLAG = JsonBoolean()
I32 = JsonNumber("INT", -(2**31), 2**31 - 1)
U8 = JsonNumber("SMALLINT", 0, 2**8 - 1)
U16 = JsonNumber("INT", 0, 2**16 - 1)
U32 = JsonNumber("BIGINT", 0, 2**32 - 1)
F32 = JsonNumber("DOUBLE", -3.4028235e38, 3.4028235e38, whole=False)

STICKER = Object(
    Field("stickerId", U32),
    Field("slot", U8),
    Field("name", TEXT),
    Field(
        "reference",
        Object(Field("price", I32), Field("quantity", U32)),
        Presence.MAY_BE_NULL,
    ),
)

KEYCHAIN = Object(*STICKER.fields, Field("pattern", U32, Presence.MAY_BE_NULL))

FADE = Object(Field("percentage", F32), Field("rank", U32), Field("type", TEXT))

ITEM = Object(
    Field("market_hash_name", TEXT),
    Field("def_index", U16),
    Field("paint_index", U16),
    Field("paint_seed", U32),
    Field("float_value", F32),
    Field("is_stattrak", FLAG),
    Field("is_souvenir", FLAG),
    Field("rarity", U8),
    Field("wear_name", TEXT),
    Field("stickers", JsonArray(STICKER), Presence.MAY_BE_ABSENT),
    Field("keychains", JsonArray(KEYCHAIN), Presence.MAY_BE_ABSENT),
    Field("fade", FADE, Presence.MAY_BE_NULL),
    Field("blue_gem", RawJsonObject(), Presence.MAY_BE_NULL),
)

REFERENCE_PRICES = Object(
    Field("base_price", I32),
    Field("float_factor", F32, Presence.MAY_BE_ABSENT),
    Field("predicted_price", I32),
    Field("quantity", U32),
    Field("keychain_price", I32, Presence.MAY_BE_ABSENT),
)

SALE = Object(
    Field("id", TEXT),
    Field("sold_at", JsonTimestamp()),
    Field("price", I32),
    Field("item", ITEM),
    # The feed sends {} for items too rare to have reference prices.
    Field("reference", REFERENCE_PRICES, Presence.MAY_BE_EMPTY),
)


def parse_sale(record: str) -> str:
    """Parse a variant record into a nested, typed struct, or return NULL if it fails schema validation."""
    return f"CAST({SALE.read(record)} AS {SALE.sql_type})"


def sale_violations(record: str) -> str:
    """Return all schema violations for a variant record as an array of (path, code)."""
    return SALE.violations(record)
