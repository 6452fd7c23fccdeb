"""Look up rows by rank and assign consecutive row numbers without a single-partition sort."""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row

from salelens.operators.frames import aggregate, with_columns
from salelens.sources.scratch import materialize

# Timestamps are counted in buckets of 2^36 microseconds (19 hours), then 2^18, then 1. The first pass returns 460 rows
# per year of history and each later pass at most 2^18, regardless of table size.
_SPAN_BITS = (36, 18, 0)

_NUMBERING_BLOCKS = 1024


class TimeRank(NamedTuple):
    """The timestamp, in epoch microseconds, at 0-based `position` of `n_rows`; `n_before` rows are strictly earlier."""

    micros: int
    position: int
    n_before: int
    n_rows: int

    @property
    def instant(self) -> str:
        """The timestamp as a SQL expression."""
        return f"timestamp_micros({self.micros}L)"


def find_timestamp_at_rank(
    df: DataFrame, column: str, position_fn: Callable[[int], int]
) -> TimeRank | None:
    """Find the timestamp at `position_fn(n)` among the column's n non-null values, ascending; return None if n is 0."""
    candidates = df.selectExpr(f"unix_micros({column}) AS micros").filter(
        "micros IS NOT NULL"
    )
    n_rows = position = None
    n_before = 0
    for bits in _SPAN_BITS:
        agg_exprs = ("count(*) AS n", "min(micros) AS first", "max(micros) AS last")
        buckets = (
            aggregate(candidates, [f"shiftright(micros, {bits})"], *agg_exprs)
            .toArrow()
            .sort_by("first")
        )
        if not buckets.num_rows:
            return None
        if n_rows is None:
            n_rows = pc.sum(buckets["n"]).as_py()
            position = position_fn(n_rows)
        bucket, offset = _find_bucket_at_rank(buckets, position - n_before)
        n_before += offset
        if bucket["first"] == bucket["last"]:
            break
        candidates = candidates.filter(
            f"micros BETWEEN {bucket['first']}L AND {bucket['last']}L"
        )
    return TimeRank(bucket["first"], position, n_before, n_rows)


def find_row_at_rank(df: DataFrame, position: int) -> Row:
    """Return the row at a 0-based position when sorted by all columns. Input rows must be distinct."""
    columns = df.columns
    partitioned = materialize(
        with_columns(df.repartitionByRange(*columns), _range="spark_partition_id()")
    )
    partition, offset = _find_bucket_at_rank(
        aggregate(partitioned, ["_range"], "count(*) AS n").toArrow().sort_by("_range"),
        position,
    )
    index_expr = (
        f"row_number() OVER (PARTITION BY _range ORDER BY {', '.join(columns)}) - 1"
    )
    indexed = with_columns(
        partitioned.filter(f"_range = {partition['_range']}"), _place=index_expr
    )
    return indexed.filter(f"_place = {position - offset}").select(*columns).collect()[0]


def with_row_number(
    df: DataFrame, group_column: str, value_column: str, output_column: str
) -> DataFrame:
    """Number distinct (group, value) rows from 0 within each group. The order depends only on the values."""
    bucketed = with_columns(
        df, _block=f"pmod(xxhash64({value_column}), {_NUMBERING_BLOCKS})"
    )
    offsets = aggregate(
        bucketed, [group_column, "_block"], "count(*) AS _size"
    ).selectExpr(
        group_column,
        "_block",
        f"sum(_size) OVER (PARTITION BY {group_column} ORDER BY _block) - _size AS _start",
    )
    index_expr = f"_start + row_number() OVER (PARTITION BY {group_column}, _block ORDER BY {value_column}) - 1"
    return bucketed.join(offsets, [group_column, "_block"]).selectExpr(
        *df.columns, f"{index_expr} AS {output_column}"
    )


def _find_bucket_at_rank(buckets: pa.Table, position: int) -> tuple[dict, int]:
    """Given sorted buckets with row counts `n`, return the bucket containing `position` and its starting row offset."""
    cumulative_counts = buckets["n"].to_numpy().cumsum()
    index = int(cumulative_counts.searchsorted(position, side="right"))
    if index == len(cumulative_counts):
        raise IndexError(f"Position {position} is beyond the last row.")
    (bucket,) = buckets.slice(index, 1).to_pylist()
    return bucket, int(cumulative_counts[index]) - bucket["n"]
