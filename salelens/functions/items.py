"""Feature expressions for item attributes that affect price: wear, stickers and pattern."""

from salelens.functions import json_values as js
from salelens.functions.syntax import array_sum, double, let, lookup

# Wear bucket name -> (minimum float value, bucket width).
WEAR_BUCKETS = {
    "Factory New": (0.0, 0.07),
    "Minimal Wear": (0.07, 0.08),
    "Field-Tested": (0.15, 0.23),
    "Well-Worn": (0.38, 0.07),
    "Battle-Scarred": (0.45, 0.55),
}


def wear_position(
    float_value: str = "float_value", wear_name: str = "wear_name"
) -> str:
    """Normalize the float value within its wear bucket (0 is best), without clamping. Unknown buckets return 0."""
    positions = {
        name: f"(double({float_value}) - {double(lower_bound)}) / {double(width)}"
        for name, (lower_bound, width) in WEAR_BUCKETS.items()
    }
    return lookup(wear_name, positions, default="0D")


def sticker_count(stickers: str = "stickers") -> str:
    """Count stickers, including those without a price."""
    return f"coalesce(array_size({stickers}), 0)"


def sticker_total(stickers: str = "stickers") -> str:
    """Sum the sticker reference prices."""
    return f"coalesce({array_sum(f'{stickers}.ref_price')}, 0)"


def sticker_max(stickers: str = "stickers") -> str:
    """Return the maximum sticker reference price, or 0 if there is none."""
    return f"coalesce(array_max({stickers}.ref_price), 0)"


def largest_sticker_set(stickers: str = "stickers") -> str:
    """Return the maximum count of identical stickers (at least 1), computed as the longest run of sorted IDs."""
    run_length = "IF(sticker_id = seen.previous, seen.run + 1, 1)"
    return f"""aggregate(
        sort_array({stickers}.sticker_id),
        named_struct('previous', bigint(NULL), 'run', 0, 'longest', 1),
        (seen, sticker_id) ->
            named_struct('previous', sticker_id, 'run', {run_length}, 'longest', greatest(seen.longest, {run_length})),
        seen -> seen.longest)"""


def blue_gem_playside(blue_gem: str = "blue_gem") -> str:
    """Extract the visible side's blue coverage from the free-form pattern JSON, or 0 if it is not a finite number."""
    # Unlike variant parsing, `from_json` accepts duplicate keys. Both ignore trailing text, so wrap the JSON to detect it.
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    parsed = f"from_json({blue_gem}, 'playside_blue VARIANT, _corrupt_record STRING', {strict_options})"
    wrapped_json = f"""concat('[{{"value":', {blue_gem}, '}}, 0]')"""
    is_valid_json = (
        f"read._corrupt_record IS NULL AND json_array_length({wrapped_json}) = 2"
    )
    score = let(
        "read",
        parsed,
        f"IF({is_valid_json}, {js.number_value('read.playside_blue')}, NULL)",
    )
    finite_score = let("number", score, "IF(abs(number) < double('inf'), number, 0D)")
    return f"IF({blue_gem} IS NULL, 0D, {finite_score})"


def listed_attachment_prices(json_text: str) -> str:
    """Extract prices from a listing's sticker or keychain JSON array, using 0 if missing or not a 32-bit integer."""
    price = let(
        "price",
        js.get_field("attachment", "reference.price"),
        f"IF({js.is_integer_literal('price')}, try_cast(price AS INT), NULL)",
    )
    prices = f"transform({js.array_elements(f'try_parse_json({json_text})')}, attachment -> coalesce({price}, 0))"
    return f"coalesce({prices}, array())"
