"""Skew-aware window operations over a key's history that stay cheap for regular keys and scale to hot keys."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from salelens.operators.frames import aggregate, with_columns

# Number of hash buckets for skew detection. A bucket is hot if its row count exceeds twice the average plus HOT_ROWS.
_HASH_BUCKETS = 16_384
HOT_ROWS = 100_000

_TIME_BUCKET_SECONDS = 3_600


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split the input into regular-key rows, repartitioned by key, and hot-key rows (None if there are none).

    Aggregations and windows on the first DataFrame need no further shuffle. Detecting hot keys costs one scan of the
    key columns and a fixed number of bucket counts.
    """
    bucket_expr = f"pmod(xxhash64({', '.join(keys)}), {_HASH_BUCKETS})"
    counts = aggregate(rows, [f"{bucket_expr} AS bucket"], "count(*) AS n").toArrow()
    bucket_sizes = counts["n"].to_numpy()
    hot_buckets = counts["bucket"].to_numpy()[
        bucket_sizes > 2 * np.sum(bucket_sizes) / _HASH_BUCKETS + HOT_ROWS
    ]
    if not len(hot_buckets):
        return rows.repartition(*keys), None
    is_hot = f"{bucket_expr} IN ({', '.join(map(str, hot_buckets))})"
    return rows.filter(f"NOT {is_hot}").repartition(*keys), rows.filter(is_hot)


def with_lag(rows: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """Add a `previous` column with the value from the key's preceding row. A single task sorts all rows of a key."""
    return with_columns(
        rows,
        previous=f"lag({value}) OVER (PARTITION BY {', '.join(keys)} ORDER BY {time})",
    )


def with_bucketed_lag(
    rows: DataFrame, keys: Sequence[str], time: str, value: str
) -> DataFrame:
    """Like `with_lag`, but for hot keys: sort hourly buckets separately, then link them by their boundary rows."""
    partition_by = ", ".join(keys)
    time_bucket = f"floor(unix_seconds({time}) / {_TIME_BUCKET_SECONDS})"
    bucket_window = f"OVER (PARTITION BY {partition_by}, {time_bucket} ORDER BY {time})"
    bucketed = with_columns(
        rows,
        previous=f"lag({value}) {bucket_window}",
        _is_first=f"lag({time}) {bucket_window} IS NULL",
        _is_last=f"lead({time}) {bucket_window} IS NULL",
    )
    boundary_window = f"OVER (PARTITION BY {partition_by}, IF(_is_first OR _is_last, NULL, {time_bucket}) ORDER BY {time})"
    lagged = with_columns(
        bucketed, previous=f"IF(_is_first, lag({value}) {boundary_window}, previous)"
    )
    return lagged.drop("_is_first", "_is_last")
