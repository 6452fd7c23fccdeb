"""Expressions for reading JSON values stored as variants.

Variants preserve distinctions that `from_json` loses: a missing key is SQL NULL, a JSON null is a variant null, and
12, 12.0 and "12" have different types. All readers in this module return NULL for invalid values.
"""

from collections.abc import Iterable

# Matches a decimal string with optional surrounding whitespace.
_DECIMAL_TEXT = r"\A\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*\z"

# Accepted boolean strings (case-insensitive).
_TRUE_STRINGS = "'1', 't', 'true', 'y', 'yes', 'on'"
_FALSE_STRINGS = "'0', 'f', 'false', 'n', 'no', 'off'"

# Numbers a variant may not represent exactly: beyond decimal precision, or beyond a double's precision or range.
_LONG_NUMBER = r"-?\d(?:[\d.]{37,}+(?:[eE][+-]?\d++)?|[\d.]{15,}+[eE][+-]?\d++|[\d.]*+[eE][+-]?\d{3,}+)"
_UP_TO_LONG_NUMBER = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|(?!{_LONG_NUMBER})[^"])*+)({_LONG_NUMBER})'
)
# Prefix for long numbers encoded as strings. Uses Unicode noncharacters, which are reserved for internal use.
_NUMBER_SENTINEL = "\ufdd0\ufdef\ufdd1\ufdee"


def parse_json_lossless(json_text: str) -> str:
    """Parse JSON to a variant, encoding long numbers as sentinel-prefixed strings for `to_json_lossless` to restore."""
    return f"""try_parse_json(regexp_replace({json_text}, r'{_UP_TO_LONG_NUMBER}', '$1"{_NUMBER_SENTINEL}$2"'))"""


def may_have_long_numbers(json_text: str) -> str:
    """Cheaply check whether `parse_json_lossless` may differ from standard parsing, with no false negatives."""
    return rf"({json_text} RLIKE r'\d(?:[eE]|[\d.]{{37}})')"


def to_json_lossless(value: str) -> str:
    """Serialize a variant or nested value to JSON, restoring numbers encoded by `parse_json_lossless`."""
    return f"""regexp_replace(to_json({value}), '"{_NUMBER_SENTINEL}([-+.0-9eE]+)"', '$1')"""


def get_field(value: str, path: str = "", sql_type: str = "VARIANT") -> str:
    """Extract the value at a case-sensitive, dot-separated path."""
    return (
        f"try_variant_get({value}, '$.{path}', '{sql_type}')"
        if path
        else f"try_cast({value} AS {sql_type})"
    )


def get_fields(value: str, keys: Iterable[str]) -> str:
    """Extract the given keys of a JSON object into a struct of variants."""
    return get_field(
        value, sql_type="STRUCT<" + ", ".join(f"`{key}`: VARIANT" for key in keys) + ">"
    )


def object_keys(value: str, path: str = "") -> str:
    """Return the keys of a JSON object. Values are cast to empty structs to avoid copying them."""
    return f"map_keys({get_field(value, path, 'MAP<STRING, STRUCT<>>')})"


def array_elements(value: str, path: str = "") -> str:
    """Extract a JSON array as an array of variants."""
    return get_field(value, path, "ARRAY<VARIANT>")


def json_type(json_text: str) -> str:
    """Classify `to_json` output as 'object', 'array', 'string', 'boolean', 'null' or 'number'."""
    return f"""CASE left({json_text}, 1)
        WHEN '{{' THEN 'object' WHEN '[' THEN 'array' WHEN '"' THEN 'string'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number'
    END"""


def is_string(value: str) -> str:
    """Check whether the value is a JSON string."""
    return f"(schema_of_variant({value}) = 'STRING')"


def is_integer_literal(value: str) -> str:
    """Check for an integer literal (40, but not 40.0 or "40"). Integers beyond 64 bits parse as decimals."""
    return rf"(schema_of_variant({value}) RLIKE r'^(BIGINT|DECIMAL\((19|[23]\d),0\))$')"


def string_value(value: str) -> str:
    """Return the decoded value of a JSON string."""
    return f"IF({is_string(value)}, try_cast({value} AS STRING), NULL)"


def number_value(value: str) -> str:
    """Cast a number, boolean (as 1 or 0) or decimal string to a double."""
    parsed_string = f"try_cast(regexp_extract(try_cast({value} AS STRING), r'{_DECIMAL_TEXT}') AS DOUBLE)"
    return f"IF({is_string(value)}, {parsed_string}, try_cast({value} AS DOUBLE))"


def integer_candidate(value: str) -> str:
    """Return `number_value`, or NULL if the input has more significant digits than the double's integer part.

    This rejects fractional values that would round to an integer at double precision.
    """
    num_digits = rf"length(btrim(regexp_replace(try_cast({value} AS STRING), r'(?s)[eE].*|\D', ''), '0'))"
    validated = f"IF(abs({number_value(value)}) >= rint(pow(10, {num_digits} - 1)), {number_value(value)}, NULL)"
    return f"IF(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS DOUBLE), {validated})"


def boolean_value(value: str) -> str:
    """Cast a JSON boolean, numeric 0 or 1, or accepted boolean string to a boolean."""
    lowercase_text = f"lower(try_cast({value} AS STRING))"
    return f"""IF({is_string(value)},
        CASE WHEN {lowercase_text} IN ({_TRUE_STRINGS}) THEN true WHEN {lowercase_text} IN ({_FALSE_STRINGS}) THEN false END,
        CASE try_cast({value} AS DOUBLE) WHEN 0D THEN false WHEN 1D THEN true END)"""
