"""Salted joins against a lookup table, for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salelens.operators.frames import collect_aggregates

MAX_HOT_KEYS = 100_000
MIN_ROWS_PER_SALT = 128


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    total_rows: int | None = None,
) -> DataFrame:
    """Join `df` to `lookup`, which has one row per key and an `n_rows` column with that key's row count in `df`.

    Hot keys are spread over a number of salts proportional to their row count. The threshold is at least
    1 / `MAX_HOT_KEYS` of all rows, so fewer than `MAX_HOT_KEYS` keys are hot, which bounds the broadcast size.
    `lookup` is scanned up to three times. Passing `total_rows`, any upper bound on the sum of `n_rows`, saves one scan.
    """
    if total_rows is None:
        (total_rows,) = collect_aggregates(lookup, "coalesce(sum(n_rows), 0)")
    rows_per_salt = max(total_rows // MAX_HOT_KEYS + 1, MIN_ROWS_PER_SALT)
    n_salts = F.ceil(F.col("n_rows") / rows_per_salt)
    hot_keys = lookup.filter(F.col("n_rows") > rows_per_salt).select(
        *join_keys, n_salts.alias("n_salts")
    )
    salt = F.when(F.col("n_salts").isNull(), 0).otherwise(
        F.pmod(F.xxhash64(*df.columns), F.col("n_salts"))
    )
    salted_df = df.join(F.broadcast(hot_keys), list(join_keys), "left").select(
        *df.columns, salt.alias("salt")
    )
    salted_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
    )
    return salted_df.join(salted_lookup.hint("merge"), [*join_keys, "salt"], how).drop(
        "salt", "n_rows"
    )
