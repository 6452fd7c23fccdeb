"""Bin counts for histograms and hexbin plots. Both take one pass to find the ranges and another to count."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from salelens.functions.syntax import array, double, double_array, name_array
from salelens.operators.frames import (
    aggregate,
    create_small_dataframe,
    stack_expr,
    collect_aggregates,
)

Ranges = Mapping[str, tuple[float, float]]

# Pad the hexagonal grid by this fraction of its width so the maximum value does not fall on the boundary.
_HEXAGON_PADDING = 1e-9

_HEXBIN_SCHEMA = {
    "target": "STRING",
    "feature": "STRING",
    "u2": "INT",
    "v2": "INT",
    "x_center": "DOUBLE",
    "y_center": "DOUBLE",
    "n": "BIGINT",
}


def column_ranges(df: DataFrame, columns: Sequence[str]) -> Ranges:
    """Return the (min, max) of each column, omitting columns with no non-null values."""
    bounds = collect_aggregates(
        df,
        *(f"array(min(double({column})), max(double({column})))" for column in columns),
    )
    return {
        column: (low, high)
        for column, (low, high) in zip(columns, bounds)
        if low is not None
    }


def histograms(
    df: DataFrame, columns: Sequence[str], n_bins: int, label_col: str
) -> DataFrame:
    """Count values in equal-width bins over each column's range, including empty bins.

    `label_col` is the output column that holds the source column name. The last bin includes its upper bound. A constant
    column gets a range of width 1 centred on its value.
    """
    ranges = {
        column: (low - 0.5, high + 0.5) if low == high else (low, high)
        for column, (low, high) in column_ranges(df, columns).items()
    }
    if not ranges:
        schema = {
            label_col: "STRING",
            "bin": "INT",
            "bin_low": "DOUBLE",
            "bin_high": "DOUBLE",
            "n": "BIGINT",
        }
        return create_small_dataframe(df.sparkSession, [], schema)

    bin_indices_expr = array(
        f"floor((double({column}) - {double(low)}) / {double(high - low)} * {n_bins})"
        for column, (low, high) in ranges.items()
    )
    binned_df = (
        df.selectExpr(f"posexplode({bin_indices_expr}) AS (series, bin)")
        .filter("bin IS NOT NULL")
        .selectExpr("series", f"int(least(bin, {n_bins - 1})) AS bin", "1L AS n")
    )
    all_bins_df = df.sparkSession.range(
        len(ranges) * n_bins, numPartitions=1
    ).selectExpr(
        f"int(id DIV {n_bins}) AS series", f"int(id % {n_bins}) AS bin", "0L AS n"
    )
    range_start = f"{double_array(low for low, _ in ranges.values())}[series]"
    range_width = f"{double_array(high - low for low, high in ranges.values())}[series]"
    return aggregate(
        binned_df.unionByName(all_bins_df), ["series", "bin"], "sum(n) AS n"
    ).selectExpr(
        f"{name_array(ranges)}[series] AS {label_col}",
        "bin",
        f"{range_start} + bin * {range_width} / {n_bins} AS bin_low",
        f"{range_start} + (bin + 1) * {range_width} / {n_bins} AS bin_high",
        "n",
    )


def hexbin_counts(
    df: DataFrame, features: Sequence[str], targets: Sequence[str], n_x_bins: int = 40
) -> DataFrame:
    """Count rows per non-empty hexagonal cell for each feature (x) and target (y) pair, skipping constant columns.

    The cell centres form two rectangular lattices offset by half a step, and each point is assigned to the nearer of
    its two candidate centres. `u2` and `v2` are the centre's coordinates in half steps.
    """
    n_y_bins = int(n_x_bins / math.sqrt(3))
    ranges = {
        name: bounds
        for name, bounds in column_ranges(df, [*features, *targets]).items()
        if bounds[0] < bounds[1]
    }
    x_axes = {
        name: _axis_origin_and_step(*ranges[name], n_x_bins, _HEXAGON_PADDING)
        for name in features
        if name in ranges
    }
    y_axes = {
        name: _axis_origin_and_step(*ranges[name], n_y_bins, 0.0)
        for name in targets
        if name in ranges
    }
    if not x_axes or not y_axes:
        return create_small_dataframe(df.sparkSession, [], _HEXBIN_SCHEMA)

    def grid_coords_expr(axes: Ranges, index_col: str, coord_col: str) -> str:
        return stack_expr(
            {
                index_col: str(index),
                coord_col: f"(double({name}) - {double(origin)}) / {double(step)}",
            }
            for index, (name, (origin, step)) in enumerate(axes.items())
        )

    def squared_distance_expr(u: str, v: str) -> str:
        return f"(u - {u}) * (u - {u}) + 3 * ((v - {v}) * (v - {v}))"

    def centre_expr(axes: Ranges, index_col: str, half_steps_col: str) -> str:
        origins, steps = zip(*axes.values())
        return f"{double_array(origins)}[{index_col}] + {double_array(steps)}[{index_col}] * {half_steps_col} / 2"

    is_integer_lattice = f"{squared_distance_expr('rint(u)', 'rint(v)')} < {squared_distance_expr('(floor(u) + 0.5D)', '(floor(v) + 0.5D)')}"
    points_df = df.selectExpr(grid_coords_expr(x_axes, "x", "u"), *y_axes).selectExpr(
        "x", "u", grid_coords_expr(y_axes, "y", "v")
    )
    cells_df = points_df.selectExpr(
        "x",
        "y",
        *(
            f"int(IF({is_integer_lattice}, 2 * rint({coord}), 2 * floor({coord}) + 1)) AS {coord}2"
            for coord in "uv"
        ),
    )
    return aggregate(cells_df, ["x", "y", "u2", "v2"], "count(*) AS n").selectExpr(
        f"{name_array(y_axes)}[y] AS target",
        f"{name_array(x_axes)}[x] AS feature",
        "u2",
        "v2",
        f"{centre_expr(x_axes, 'x', 'u2')} AS x_center",
        f"{centre_expr(y_axes, 'y', 'v2')} AS y_center",
        "n",
    )


def _axis_origin_and_step(
    low: float, high: float, n_steps: int, padding: float
) -> tuple[float, float]:
    """Return the origin and step size of an axis after padding its range."""
    margin = padding * (high - low)
    low, high = low - margin, high + margin
    return low, (high - low) / n_steps
