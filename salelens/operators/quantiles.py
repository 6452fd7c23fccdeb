"""Compute exact quantiles per group in bounded memory, regardless of group size.

Spark's `percentile` collects an entire group in one task. Here, only groups of at most `MAX_VALUES` rows are
collected and sorted. Larger groups use a distributed histogram instead: bucket counts identify the bucket containing
the quantile, and that bucket is subdivided repeatedly until the exact value is resolved. This takes two passes for
groups of millions of rows and three for billions.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salelens.functions.syntax import array, double
from salelens.operators.frames import (
    aggregate,
    alias_exprs,
    broadcast_if_small,
    stack_expr,
    union_all,
    with_columns,
)
from salelens.sources.scratch import materialize

# Maximum number of values or bucket counts that a single task receives per group.
MAX_VALUES = 200_000

# Initial buckets use a log scale, which covers all doubles in fewer than MAX_VALUES buckets.
_INITIAL_BUCKET_KEYS = ("signum(x)", "floor(ln(abs(x)) * 64)")
_BUCKET_AGGREGATES = ("count(*) AS n", "min(x) AS low", "max(x) AS high")


class Quantile(NamedTuple):
    """The `q` quantile of a numeric expression's non-null values, interpolated at sorted position q * (n - 1)."""

    value: str
    q: float


def median(value: str) -> Quantile:
    """Return the `Quantile` for the median: the middle value, or the mean of the two middle values."""
    return Quantile(value, 0.5)


def quantile_of_sorted(values: str, q: float) -> str:
    """Build a SQL expression for the `q` quantile of a sorted array; it evaluates to null for an empty array."""
    position = f"({double(q)} * (array_size({values}) - 1))"
    return _interpolate(
        f"get({values}, int(floor({position})))",
        f"get({values}, int(ceil({position})))",
        position,
    )


def aggregate_with_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    **aggregates: str,
) -> DataFrame:
    """Return one row per group with the grouping keys, named aggregates and named exact quantiles.

    The input is scanned more than once, so `materialize` it if it is expensive to compute.
    """
    group_sizes = aggregate(
        rows, [f"{key} AS _large_{key}" for key in keys], "count(*) AS _size"
    )
    large_groups = materialize(
        with_columns(
            group_sizes.filter(f"_size > {MAX_VALUES}"),
            _group="monotonically_increasing_id()",
        )
    )
    if large_groups.isEmpty():
        return _quantiles_by_sorting(rows, keys, quantiles, aggregates)
    if not keys:
        return _quantiles_by_counting(
            with_columns(rows, _group="0L"), keys, quantiles, aggregates
        )
    join_condition = F.expr(" AND ".join(f"{key} <=> _large_{key}" for key in keys))
    tagged = rows.join(broadcast_if_small(large_groups), join_condition, "left")
    small_group_stats = _quantiles_by_sorting(
        tagged.filter("_group IS NULL"), keys, quantiles, aggregates
    )
    return small_group_stats.unionByName(
        _quantiles_by_counting(
            tagged.filter("_group IS NOT NULL"), keys, quantiles, aggregates
        )
    )


def _interpolate(lower: str, upper: str, position: str) -> str:
    weight = f"({position} - floor({position}))"
    return (
        f"IF({lower} = {upper}, {lower}, (1 - {weight}) * {lower} + {weight} * {upper})"
    )


def _quantiles_by_sorting(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Compute quantiles by collecting and sorting each group. Groups must have at most `MAX_VALUES` rows."""
    array_columns = {value: f"_sorted_{name}" for name, (value, _) in quantiles.items()}
    collect_exprs = (
        f"sort_array(collect_list(double({value}))) AS {name}"
        for value, name in array_columns.items()
    )
    quantile_exprs = {
        name: quantile_of_sorted(array_columns[value], q)
        for name, (value, q) in quantiles.items()
    }
    return aggregate(rows, keys, *alias_exprs(aggregates), *collect_exprs).selectExpr(
        *keys, *aggregates, *alias_exprs(quantile_exprs)
    )


def _quantiles_by_counting(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Compute quantiles by iterative histogram refinement for groups of any size, identified by `_group`."""
    series = list(dict.fromkeys(quantile.value for quantile in quantiles.values()))
    explode_expr = (
        f"posexplode({array(f'double({value})' for value in series)}) AS (series, x)"
    )
    values = rows.selectExpr("_group", explode_expr).filter("x IS NOT NULL")
    quantile_specs = stack_expr(
        {"name": f"'{name}'", "of_series": str(series.index(value)), "q": double(q)}
        for name, (value, q) in quantiles.items()
    )
    buckets = aggregate(
        values, ["_group", "series", *_INITIAL_BUCKET_KEYS], *_BUCKET_AGGREGATES
    )
    buckets = buckets.selectExpr("*", quantile_specs).filter("series = of_series")
    buckets = with_columns(
        buckets, position="q * (sum(n) OVER (PARTITION BY _group, name) - 1)"
    )

    pass_results = []
    while True:
        pass_results.append(materialize(_locate(buckets)))
        unresolved = pass_results[-1].filter("value IS NULL")
        if unresolved.isEmpty():
            break
        candidates = values.join(
            broadcast_if_small(unresolved), ["_group", "series"]
        ).filter("x >= low AND x <= high")
        bucket_key = f"IF(n <= {MAX_VALUES}, x, floor((x - low) / (high - low) * {MAX_VALUES - 1}))"
        buckets = aggregate(
            candidates,
            ["_group", "series", "name", "position", bucket_key],
            *_BUCKET_AGGREGATES,
        )

    group_stats = aggregate(
        rows, ["_group", *keys], "count(*)", *alias_exprs(aggregates)
    )
    packed_stats = group_stats.selectExpr(
        "_group", f"struct({', '.join(['_group', *keys, *aggregates])}) AS measured"
    )
    combined = aggregate(
        packed_stats.unionByName(union_all(pass_results), allowMissingColumns=True),
        ["_group"],
        "any_value(measured, true) AS measured",
        *(f"max(IF(name = '{name}', value, NULL)) AS {name}" for name in quantiles),
    )
    return combined.selectExpr(
        *(f"measured.{name}" for name in (*keys, *aggregates)), *quantiles
    )


def _locate(buckets: DataFrame) -> DataFrame:
    """For each group and quantile, find the containing bucket, the position within it, and the `value` if resolved.

    The value is resolved when the bucket has one distinct value or the position falls between two adjacent buckets.
    """
    bucket_offsets = with_columns(
        buckets, start="sum(n) OVER (PARTITION BY _group, name ORDER BY low) - n"
    )
    interpolated = _interpolate("min(high)", "max(low)", "min(position)")
    return aggregate(
        bucket_offsets.filter(
            "start <= ceil(position) AND floor(position) < start + n"
        ),
        ["_group", "name", "series"],
        f"IF(count(*) = 2 OR min(low) = max(high), {interpolated}, NULL) AS value",
        "min(position) - min(start) AS position",
        "sum(n) AS n",
        "min(low) AS low",
        "max(high) AS high",
    )
