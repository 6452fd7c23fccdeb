"""Edge-case rows for the source tables. All of them, including the malformed JSON, are synthetic test data."""

import json
from datetime import date

from tests.samples import (
    ABSENT,
    utc_timestamp,
    make_listing,
    record,
    make_response,
    make_saved_model,
    make_sticker,
    make_model_term,
    make_sale_version,
)

# Overrides applied to a valid record, paired with the expected violations.
RECORD_CASES = [
    ({}, []),
    (
        {
            "Price": 1,
            "item.lock_days": None,
            "item.stickers.0.scuff": 0.5,
            "item.stickers.1.scuff": {"x": 1},
        },
        [],
    ),
    (
        {
            "price": " 12 ",
            "item.paint_seed": "12.0",
            "item.rarity": 3.0,
            "reference.quantity": True,
        },
        [],
    ),
    (
        {
            "price": "+1e3",
            "item.float_value": ".5",
            "reference.float_factor": False,
            "item.def_index": "\t8\n",
        },
        [],
    ),
    ({"item.is_stattrak": "YES", "item.is_souvenir": 0.0}, []),
    ({"item.is_stattrak": 1, "item.is_souvenir": "f"}, []),
    (
        {
            "price": -(2**31),
            "item.paint_seed": 2**32 - 1,
            "item.rarity": 255,
            "item.def_index": 65535,
        },
        [],
    ),
    ({"reference": {}}, []),
    ({"reference": None}, []),
    ({"reference": ABSENT}, []),
    (
        {
            "reference.float_factor": ABSENT,
            "item.stickers": ABSENT,
            "item.keychains": ABSENT,
        },
        [],
    ),
    ({"item.fade": None, "item.blue_gem": None, "item.keychains.0.pattern": None}, []),
    (
        {
            "item.blue_gem": {},
            "item.stickers.0.reference": None,
            "item.keychains.0.reference": ABSENT,
        },
        [],
    ),
    ({"item.fade": {"percentage": "97.5", "rank": 3, "type": "none", "out_of": 9}}, []),
    ({"item.stickers.0.reference.price": "300"}, []),
    ({"item.stickers.0.reference.price": 40.0}, []),
    ({"sold_at": "2026-03-01T00:30:00.999999999+02:00"}, []),
    ({"sold_at": "2024-02-29T23:59:59"}, []),
    ({"reference.predicted_price": 0, "price": 0}, []),
    ({"sold_at": ABSENT}, ["sold_at:missing"]),
    ({"id": 12, "item.wear_name": True}, ["id:type", "item.wear_name:type"]),
    ({"id": None, "price": None}, ["id:type", "price:type"]),
    ({"price": 12.5}, ["price:type"]),
    ({"price": "true"}, ["price:type"]),
    (
        {"price": "1d", "item.float_value": "NaN"},
        ["item.float_value:type", "price:type"],
    ),
    ({"price": "", "item.paint_seed": "0x10"}, ["item.paint_seed:type", "price:type"]),
    ({"price": [1], "item.float_value": {}}, ["item.float_value:type", "price:type"]),
    ({"price": 2**31, "item.rarity": 256}, ["item.rarity:range", "price:range"]),
    (
        {"item.paint_index": -1, "item.paint_seed": 10**30},
        ["item.paint_index:range", "item.paint_seed:range"],
    ),
    (
        {"item.float_value": 1e39, "price": 3000000000.5},
        ["item.float_value:range", "price:type"],
    ),
    (
        {"item.is_stattrak": 2, "item.is_souvenir": "maybe"},
        ["item.is_souvenir:type", "item.is_stattrak:type"],
    ),
    (
        {"item.is_stattrak": "1.0", "item.is_souvenir": " no"},
        ["item.is_souvenir:type", "item.is_stattrak:type"],
    ),
    ({"sold_at": 1783000000}, ["sold_at:type"]),
    ({"sold_at": "soon"}, ["sold_at:time"]),
    ({"sold_at": "2026-02-30T10:00:00Z"}, ["sold_at:time"]),
    ({"sold_at": "2026-03-01T24:00:00Z"}, ["sold_at:time"]),
    ({"sold_at": "2026-03-01T10:00:60Z"}, ["sold_at:time"]),
    ({"sold_at": "2026-03-01 10:00:00Z"}, ["sold_at:time"]),
    ({"sold_at": "2026-03-01T10:00:00Z\n"}, ["sold_at:time"]),
    ({"sold_at": "2026-03-01T10:00:00.1234567890Z"}, ["sold_at:time"]),
    ({"sold_at": "2026-03-01T10:00:00+25:00"}, ["sold_at:time"]),
    ({"item": ABSENT}, ["item:missing"]),
    ({"item": None, "reference": []}, ["item:type", "reference:type"]),
    (
        {"item.stickers": None, "item.keychains": {"0": {}}},
        ["item.keychains:type", "item.stickers:type"],
    ),
    (
        {"item.stickers.1": None, "item.stickers.0.slot": 300},
        ["item.stickers.0.slot:range", "item.stickers.1:type"],
    ),
    (
        {"item.stickers.1.reference": {}},
        [
            "item.stickers.1.reference.price:missing",
            "item.stickers.1.reference.quantity:missing",
        ],
    ),
    (
        {"item.stickers.0.reference": {"quantity": 1}},
        ["item.stickers.0.reference.price:missing"],
    ),
    ({"item.keychains.0.pattern": "x"}, ["item.keychains.0.pattern:type"]),
    (
        {"item.fade": {}},
        [
            "item.fade.percentage:missing",
            "item.fade.rank:missing",
            "item.fade.type:missing",
        ],
    ),
    ({"item.fade": 5, "item.blue_gem": "{}"}, ["item.blue_gem:type", "item.fade:type"]),
    (
        {"reference.float_factor": None, "reference.keychain_price": None},
        ["reference.float_factor:type", "reference.keychain_price:type"],
    ),
    (
        {"reference": {"refreshed": True}},
        [
            "reference.base_price:missing",
            "reference.predicted_price:missing",
            "reference.quantity:missing",
        ],
    ),
]

# Stored pattern JSON mapped to the expected blue-gem score.
BLUE_GEM_CASES = {
    '{"playside_blue": 7.5}': 7.5,
    '{"playside_blue": 100}': 100.0,
    '{"playside_blue": " 7.5 "}': 7.5,
    '{"playside_blue": -3e1}': -30.0,
    '{"playside_blue": true}': 1.0,
    '{"playside_blue": "true"}': 0.0,
    '{"playside_blue": "Infinity"}': 0.0,
    '{"playside_blue": "1e999"}': 0.0,
    '{"playside_blue": "7d"}': 0.0,
    '{"playside_blue": null, "$": [1]}': 0.0,
    '{"playside_blue": [7.5]}': 0.0,
    '{"Playside_Blue": 7.5}': 0.0,
    '{"playside_blue": 7.5': 0.0,
    '[{"playside_blue": 7.5}]': 0.0,
    "{}": 0.0,
    "null": 0.0,
    " ": 0.0,
}

# DuckDB's JSON functions cannot distinguish the cases below, so they are excluded from the test tables.

# Raw JSON price values mapped to the expected violations.
FINE_PRICE_CASES = {
    '"12.0000000000000000001"': ["price:type"],
    "12.0000000000000000001": ["price:type"],
    '"0.99999999999999999999"': ["price:type"],
    '"1e-400"': ["price:type"],
    '"1e400"': ["price:range"],
    '"0012.000000000000000000000"': [],
    '"1200e-2"': [],
    '"-0.0e-400"': [],
    "1.2e3": [],
}

# Numbers that fit neither a double nor a decimal and must be preserved verbatim.
LONG_NUMBERS = [
    "1e999",
    "-1E-400",
    "1234567890123456789012345678901234567890123",
    "1.234567890123456789e5",
]

REPEATED_KEY_CASES = {
    '{"playside_blue": 7.5, "x": 1, "x": 2}': 7.5,
    '{"playside_blue": 1, "playside_blue": "2"}': 2.0,
    '{"playside_blue": 7.5, "x": 1, "x": 2} and more': 0.0,
    '{"playside_blue": 7.5, "x": 1, "x": ': 0.0,
    '{"playside_blue": 7.5}, {}': 0.0,
    '{"playside_blue": 7.5}]': 0.0,
    "{'playside_blue': 7.5}": 0.0,
}

_SPECIAL_CHARS_NAME = 'Odd  "Name" 100% /#: É'

_VERSIONS = [
    # Versions that differ only in a low-precedence tie-breaker column.
    make_sale_version("tie-quantity", ref_quantity=1),
    make_sale_version("tie-quantity", ref_quantity=2),
    make_sale_version("tie-null", keychain_id=0, keychain_ref_price=7),
    make_sale_version("tie-null", fade_pct=99.0),
    make_sale_version("tie-list", stickers=[make_sticker(1, 900)]),
    make_sale_version("tie-list", stickers=[make_sticker(1, 900), make_sticker(1, 5)]),
    make_sale_version("tie-list", stickers=[make_sticker(None, 950), make_sticker(9)]),
    make_sale_version("tie-text", wear_name="\U0001f409"),
    make_sale_version("tie-text", wear_name="～"),
    # The same sale ID under near-identical keys.
    *(
        make_sale_version("same", market_hash_name=name)
        for name in ("Café", "Cafe\u0301", "café", "Café ", "")
    ),
    *(
        make_sale_version("same", paint_index=index, price=1000 + index)
        for index in (0, 44, 45)
    ),
    # A correction moves the sale to another month, then a late-arriving load of an old run makes it unusable.
    make_sale_version(
        "moved",
        sold_at=utc_timestamp("2025-09-30T23:59:59.999999"),
        _ingested_at=utc_timestamp("2025-09-30T23:59:59.999"),
    ),
    make_sale_version(
        "moved",
        sold_at=utc_timestamp("2025-10-01T00:00:00"),
        _ingested_at=utc_timestamp("2025-10-01T00:00:00"),
    ),
    make_sale_version(
        "moved",
        price=0,
        _ingested_at=utc_timestamp("2026-09-01T00:00:00"),
        _snapshot_date=date(2025, 10, 5),
    ),
    make_sale_version("exactly-ten", price=10_000, ref_predicted_price=1000),
    make_sale_version("over-ten-b", price=10_001, ref_predicted_price=10_000),
    make_sale_version(
        "over-ten-c", price=10_001, ref_base_price=10_000, ref_predicted_price=1000
    ),
    *(
        make_sale_version(
            f"zero-{n}", market_hash_name="Free", price=0, ref_predicted_price=-n
        )
        for n in range(4)
    ),
    make_sale_version("no-base", ref_base_price=0, stickers=[make_sticker(1)]),
    make_sale_version(
        "big-sum",
        price=2**31 - 1,
        ref_base_price=2**31 - 1,
        ref_predicted_price=2**31 - 1,
    ),
    make_sale_version(
        "gaps",
        stickers=[
            None,
            make_sticker(None, None),
            make_sticker(None),
            make_sticker(4, None, name=None),
            make_sticker(4, -5),
        ],
    ),
    make_sale_version(
        "set",
        stickers=[
            make_sticker(3),
            make_sticker(4, 0),
            make_sticker(3, 120, name="A"),
            make_sticker(3),
        ],
        keychain_id=3,
    ),
    make_sale_version("out-of-bucket", wear_name="Factory New", float_value=0.14),
    make_sale_version(
        "below-bucket",
        wear_name="Battle-Scarred",
        float_value=0.1,
        rarity=0,
        def_index=0,
        paint_seed=0,
    ),
    make_sale_version("full-fade", fade_pct=100.0, fade_type="sweep", fade_rank=1),
    make_sale_version("untyped-fade", fade_pct=90.0),
    make_sale_version("unscored-fade", fade_type="", wear_name="none"),
    *(
        make_sale_version(f"gem-{n}", blue_gem=text)
        for n, text in enumerate(BLUE_GEM_CASES)
    ),
    # Existing sales that are redelivered by the landed responses.
    make_sale_version("landed-newer"),
    make_sale_version("landed-unusable"),
    make_sale_version(
        "landed-older", _ingested_at=utc_timestamp("2026-08-01T00:00:00")
    ),
    make_sale_version(
        "landed-tied", _ingested_at=utc_timestamp("2026-07-01T06:00:00.123"), price=1400
    ),
]

_VALID_RECORDS = [
    record({"id": f"case-{n}", **overrides})
    for n, (overrides, violations) in enumerate(RECORD_CASES)
    if not violations
]
_LANDED_RECORDS = [
    record({"id": f"landed-{kind}"}) for kind in ("newer", "older", "tied")
]
_BODIES_WITHOUT_RECORDS = [None, "", " ", "[", "<html>", "null", '"x"', "{}", " [ ] "]

_RESPONSES = [
    *(
        make_response(-100 - n, [record(overrides), record()])
        for n, (overrides, _) in enumerate(RECORD_CASES)
    ),
    make_response(
        -1, _VALID_RECORDS * 2, market_hash_name=_SPECIAL_CHARS_NAME, paint_index=None
    ),
    make_response(
        -2,
        [*_LANDED_RECORDS, record({"id": "landed-unusable", "price": 99_999})],
        market_hash_name=_SPECIAL_CHARS_NAME.lower(),
    ),
    make_response(
        -3, [record(), None, 17, "text", [], True, {}], run_date=date(2026, 7, 14)
    ),
    make_response(-4, [record()], http_status=None, run_date=date(2026, 8, 31)),
    make_response(-5, [record()], http_status=503),
    *(
        make_response(-10 - n, body=body)
        for n, body in enumerate(_BODIES_WITHOUT_RECORDS)
    ),
]

_PRICED_STICKERS = [
    {"reference": {"price": price}}
    for price in (300, "300", 40.0, 2**31, -(2**31), True, None)
]

_LISTINGS = [
    make_listing(
        "odd-stickers",
        stickers=json.dumps([*_PRICED_STICKERS, None, 5, {}]),
        scm_price=2**31 - 1,
    ),
    make_listing("odd-keychains", keychains=json.dumps(_PRICED_STICKERS)),
    *(
        make_listing("odd-text", stickers=text, keychains=text)
        for text in (None, "", "null", "[{", json.dumps(_PRICED_STICKERS[0]))
    ),
    make_listing("no-reference", scm_price=None, price=0),
    make_listing("twice", price=5, _ingested_at=utc_timestamp("2026-03-03T00:00:00")),
    make_listing("twice", price=9),
    make_listing("sale-day", _snapshot_date=date(2026, 3, 1)),
    make_listing("never-sold", market_hash_name="Free"),
]

_TERMS = [
    make_model_term("float_value", 0.3, 0.2),
    make_model_term("float_value", 0.1, -4.0, 0.3),
    make_model_term("is_stattrak"),
    make_model_term("n_stickers"),
]
_IGNORED_TERMS = [
    None,
    make_model_term(None),
    make_model_term("fade_pct", None),
    make_model_term("fade_pct", std=0.0),
    make_model_term("Fade_pct"),
    make_model_term("rarity"),
]

_MODELS = [
    make_saved_model(
        6_000_000_000, "champion", "target_b", 0.1, _TERMS + _IGNORED_TERMS
    ),
    make_saved_model(6_000_000_001, "challenger", "target_b", 0.1, _TERMS[::-1]),
    make_saved_model(6_000_000_002, "Champion"),
    make_saved_model(6_000_000_003, "challenger", "target_d"),
]

TABLES = {
    "sale_versions": _VERSIONS,
    "sale_responses": _RESPONSES,
    "listing_snapshots": _LISTINGS,
    "saved_models": _MODELS,
}
