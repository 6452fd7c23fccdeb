"""Helpers for building SQL expression strings."""

import math
from collections.abc import Iterable, Mapping


def double(value: float) -> str:
    """Format a full-precision DOUBLE literal. Spark would parse a bare `0.07` as a decimal."""
    value = float(value)
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"


def array(elements: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(elements)})"


def double_array(values: Iterable[float]) -> str:
    """Build an array of DOUBLE literals."""
    return array(map(double, values))


def name_array(names: Iterable[str]) -> str:
    """Build an array of string literals from column or key names. Names are not escaped, so don't pass data values."""
    return array(f"'{name}'" for name in names)


def is_one_of(value: str, names: Iterable[str]) -> str:
    """Check whether a string is in `names`, which may be empty."""
    return f"array_contains(CAST({name_array(names)} AS ARRAY<STRING>), {value})"


def lookup(key_expr: str, cases: Mapping[str, str], default: str = "NULL") -> str:
    """Build a CASE expression that maps string keys to expressions."""
    branches = " ".join(f"WHEN '{key}' THEN {value}" for key, value in cases.items())
    return f"CASE {key_expr} {branches} ELSE {default} END"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` in `body`. Spark skips subexpression elimination in array lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"


def count_where(array_expr: str, predicate: str) -> str:
    """Count the array elements that satisfy the lambda `predicate`."""
    return f"array_size(filter({array_expr}, {predicate}))"


def array_sum(array_expr: str) -> str:
    """Sum an array's non-null integers as a BIGINT."""
    return (
        f"aggregate({array_expr}, 0L, (total, addend) -> total + coalesce(addend, 0))"
    )
