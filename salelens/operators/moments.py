"""Means and cross-products of numeric columns: the sufficient statistics for correlations and least-squares fits.

Each task reduces its Arrow batches to one small matrix with numpy, and Spark merges the matrices element-wise.
This is several times faster than a built-in aggregate per column pair. The task functions are closures, so
executors only need numpy and pyarrow.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salelens.operators.frames import aggregate, with_columns


@dataclass(frozen=True)
class Moments:
    """Row count, per-column mean, min and max, and scatter matrix (summed products of deviations from the means)."""

    n: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n)
        )
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(n, self.mean + delta * (other.n / n), low, high, scatter)


def pairwise_moments(
    rows: DataFrame, columns: Sequence[str], group_expr: str = "0"
) -> DataFrame:
    """Compute moments for each value `grp` of the integer expression `group_expr` and column index pair (i, j).

    Each row has `n`; `mean`, `low` and `high` of column i; and `scatter`, the summed product of the pair's deviations.
    """
    n_columns = len(columns)

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries_by_group = {}
        for batch in batches:
            groups, *values = (column.to_numpy() for column in batch.columns)
            matrix = np.column_stack(values)
            for key in np.unique(groups):
                block = matrix[groups == key]
                mean = block.mean(axis=0)
                deviations = block - mean
                summary = (
                    len(block),
                    mean,
                    block.min(axis=0),
                    block.max(axis=0),
                    deviations.T @ deviations,
                )
                summaries_by_group.setdefault(key, []).append(summary)
        i, j = np.divmod(np.arange(n_columns * n_columns), n_columns)
        for key, summaries in summaries_by_group.items():
            sizes, means, lows, highs, scatters = map(np.array, zip(*summaries))
            mean = np.average(means, axis=0, weights=sizes)
            scatter = scatters.sum(axis=0) + ((means - mean).T * sizes) @ (means - mean)
            yield pa.record_batch(
                {
                    "grp": np.full_like(i, key),
                    "i": i,
                    "j": j,
                    "n": np.full_like(i, sizes.sum()),
                    "mean_i": mean[i],
                    "mean_j": mean[j],
                    "low": lows.min(axis=0)[i],
                    "high": highs.max(axis=0)[i],
                    "scatter": scatter.ravel(),
                }
            )

    partials = rows.selectExpr(
        f"bigint({group_expr}) AS grp", *_as_doubles(columns)
    ).mapInArrow(
        compute_partition_moments,
        "grp LONG, i LONG, j LONG, n LONG, mean_i DOUBLE, mean_j DOUBLE, low DOUBLE, high DOUBLE, scatter DOUBLE",
    )
    cell_window = "OVER (PARTITION BY grp, i, j)"
    with_group_means = with_columns(
        partials,
        overall_i=f"sum(n * mean_i) {cell_window} / sum(n) {cell_window}",
        overall_j=f"sum(n * mean_j) {cell_window} / sum(n) {cell_window}",
    )
    return aggregate(
        with_group_means,
        ["grp", "i", "j"],
        "sum(n) AS n",
        "max(overall_i) AS mean",
        "min(low) AS low",
        "max(high) AS high",
        "sum(scatter + n * (mean_i - overall_i) * (mean_j - overall_j)) AS scatter",
    )


def collect_moments(
    rows: DataFrame, columns: Sequence[str], group_expr: str = "0"
) -> dict[int, Moments]:
    """Collect the moments of non-null columns for a small number of groups, such as weeks, in ascending key order."""
    n_columns = len(columns)
    cells = (
        pairwise_moments(rows, columns, group_expr)
        .toArrow()
        .to_pandas()
        .sort_values(["grp", "i", "j"])
    )
    moments = {}
    for key, group_cells in cells.groupby("grp"):
        mean, low, high = (
            group_cells[name].to_numpy()[::n_columns]
            for name in ("mean", "low", "high")
        )
        scatter = group_cells["scatter"].to_numpy().reshape(n_columns, n_columns)
        moments[int(key)] = Moments(
            int(group_cells["n"].iloc[0]), mean, low, high, (scatter + scatter.T) / 2
        )
    return moments


def sum_over_blocks(
    rows: DataFrame,
    columns: Sequence[str],
    block_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum `block_fn(matrix)`, an array of the given shape, over all Arrow batches of the non-null columns."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += block_fn(
                np.column_stack([column.to_numpy() for column in batch.columns])
            )
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    partials = rows.selectExpr(*_as_doubles(columns)).mapInArrow(
        sum_partition, "cell LONG, value DOUBLE"
    )
    sums = aggregate(partials, ["cell"], "sum(value) AS value").toArrow()
    result = np.zeros(shape)
    result.ravel()[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return result


def _as_doubles(columns: Sequence[str]) -> list[str]:
    return [f"double({column}) AS x{index}" for index, column in enumerate(columns)]
