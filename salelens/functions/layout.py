"""JSON types for declaring record schemas and generating their validation expressions.

A schema provides two expressions over a variant. `read` runs on every record and returns the parsed value, or NULL
if any part is invalid. `violations` reports each error's path and code, so it only needs to run on invalid records.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from enum import Enum

from salelens.functions import json_values as js
from salelens.functions.dates import parse_feed_time
from salelens.functions.syntax import let, struct


def _violation(path: str, code: str) -> str:
    return f"array(named_struct('path', {path}, 'code', '{code}'))"


class JsonType(ABC):
    """Base class for JSON types. In all methods, `value` is a variant expression and `path` a string expression."""

    sql_type: str

    @abstractmethod
    def read(self, value: str) -> str:
        """Parse the value into a form castable to `sql_type`, or return NULL."""

    def accepts(self, parsed: str) -> str:
        """Check whether a value returned by `read` is valid."""
        return f"{parsed} IS NOT NULL"

    def violations(self, value: str, path: str) -> str:
        """Return all schema violations for a non-missing value as an array of (path, code)."""
        return f"IF({self.read(value)} IS NULL, {_violation(path, 'type')}, array())"


class JsonString(JsonType):
    """A JSON string. Other types are not coerced."""

    sql_type = "STRING"

    def read(self, value: str) -> str:
        return js.string_value(value)


class JsonBoolean(JsonType):
    """A boolean in any representation accepted by `boolean_value`."""

    sql_type = "BOOLEAN"

    def read(self, value: str) -> str:
        return js.boolean_value(value)


class RawJsonObject(JsonType):
    """An arbitrary object, stored as a JSON string."""

    sql_type = "STRING"

    def read(self, value: str) -> str:
        return f"IF({js.object_keys(value)} IS NULL, NULL, to_json({value}))"


class JsonTimestamp(JsonType):
    """A string containing a valid feed timestamp."""

    sql_type = "TIMESTAMP"

    def read(self, value: str) -> str:
        return let("text", f"try_cast({value} AS STRING)", parse_feed_time("text"))

    def violations(self, value: str, path: str) -> str:
        return f"""CASE
            WHEN NOT {js.is_string(value)} THEN {_violation(path, "type")}
            WHEN {self.read(value)} IS NULL THEN {_violation(path, "time")}
            ELSE array()
        END"""


@dataclass(frozen=True)
class JsonNumber(JsonType):
    """A number in an inclusive range. Integers are also parsed as doubles, which represent 32-bit values exactly."""

    sql_type: str
    low: float
    high: float
    whole: bool = True

    def read(self, value: str) -> str:
        return js.integer_candidate(value) if self.whole else js.number_value(value)

    def accepts(self, parsed: str) -> str:
        return f"{self._has_type(parsed)} AND {self._in_range(parsed)}"

    def violations(self, value: str, path: str) -> str:
        range_errors = (
            f"IF({self._in_range('number')}, array(), {_violation(path, 'range')})"
        )
        return let(
            "number",
            self.read(value),
            f"IF({self._has_type('number')}, {range_errors}, {_violation(path, 'type')})",
        )

    def _has_type(self, number: str) -> str:
        return f"{number} = rint({number})" if self.whole else f"{number} IS NOT NULL"

    def _in_range(self, number: str) -> str:
        return f"{number} >= {self.low}D AND {number} <= {self.high}D"


@dataclass(frozen=True)
class JsonArray(JsonType):
    """An array of objects."""

    element: "Object"

    @property
    def sql_type(self) -> str:
        return f"ARRAY<{self.element.sql_type}>"

    def read(self, value: str) -> str:
        return f"transform({js.array_elements(value)}, element -> {self.element.read('element')})"

    def accepts(self, parsed: str) -> str:
        return f"forall({parsed}, element -> element IS NOT NULL)"

    def violations(self, value: str, path: str) -> str:
        element_errors = self.element.violations(
            "element", f"concat({path}, '.', string(place))"
        )
        errors = f"flatten(transform({js.array_elements(value)}, (element, place) -> {element_errors}))"
        return f"coalesce({errors}, {_violation(path, 'type')})"


class Presence(Enum):
    """Rules for when a field may be missing, null or empty, as SQL predicates on the variant `{0}`."""

    REQUIRED = "false"
    MAY_BE_ABSENT = "{0} IS NULL"
    MAY_BE_NULL = "{0} IS NULL OR is_variant_null({0})"
    MAY_BE_EMPTY = (
        "{0} IS NULL OR is_variant_null({0}) OR array_size("
        + js.object_keys("{0}")
        + ") = 0"
    )


@dataclass(frozen=True)
class Field:
    """A named field in a JSON object schema."""

    name: str
    kind: JsonType
    presence: Presence = Presence.REQUIRED

    def is_valid(self, value: str, parsed: str) -> str:
        """Check whether the field is valid, given its raw and parsed values."""
        return f"({self.kind.accepts(parsed)} OR {self.presence.value.format(value)})"

    def violations(self, value: str, path: str) -> str:
        """Return all schema violations for the field as an array of (path, code)."""
        errors = self.kind.violations(value, path)
        if self.presence is Presence.REQUIRED:
            return f"IF({value} IS NULL, {_violation(path, 'missing')}, {errors})"
        return f"IF({self.presence.value.format(value)}, array(), {errors})"


class Object(JsonType):
    """An object with declared fields. Unknown keys are ignored, and fields without a value parse as NULL."""

    ROOT_PATH = "'$'"

    def __init__(self, *fields: Field):
        self.fields = fields
        self.keys = tuple(field.name for field in fields)
        self.sql_type = (
            "STRUCT<"
            + ", ".join(f"`{field.name}`: {field.kind.sql_type}" for field in fields)
            + ">"
        )

    def read(self, value: str) -> str:
        parsed = struct(
            {
                field.name: field.kind.read(f"given.{field.name}")
                for field in self.fields
            }
        )
        is_valid = " AND ".join(
            field.is_valid(f"given.{field.name}", f"typed.{field.name}")
            for field in self.fields
        )
        validated = let("typed", parsed, f"IF({is_valid}, typed, NULL)")
        return let(
            "given",
            js.get_fields(value, self.keys),
            f"IF(given IS NULL, NULL, {validated})",
        )

    def violations(self, value: str, path: str = ROOT_PATH) -> str:
        def child_path(key: str) -> str:
            return f"'{key}'" if path == self.ROOT_PATH else f"concat({path}, '.{key}')"

        field_errors = ", ".join(
            field.violations(f"given.{field.name}", child_path(field.name))
            for field in self.fields
        )
        errors = (
            f"IF(given IS NULL, {_violation(path, 'type')}, concat({field_errors}))"
        )
        return let("given", js.get_fields(value, self.keys), errors)
