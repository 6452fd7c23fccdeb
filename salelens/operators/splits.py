"""Split sales chronologically. A random split would leak prices from the test period into training.

These operators scan their input several times, so `materialize` it if it is expensive to compute.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salelens.functions.syntax import double
from salelens.operators.frames import collect_aggregates, with_columns
from salelens.operators.ranks import find_timestamp_at_rank, find_row_at_rank
from salelens.schemas import SALE_KEY

TEST_FRACTION = 0.2
FIT_FRACTION = 0.9


class TemporalLeakError(ValueError):
    """Raised when a test sale is not strictly later than every training sale."""


@dataclass(frozen=True)
class TemporalSplit:
    """Rows labelled by `side`: 'train' before the cutoff (in epoch microseconds) and 'test' at or after it."""

    rows: DataFrame
    cutoff_micros: int | None
    n_train: int
    n_test: int

    @property
    def train(self) -> DataFrame:
        """The training rows, before the cutoff."""
        return self.rows.filter("side = 'train'")

    @property
    def test(self) -> DataFrame:
        """The test rows, at or after the cutoff."""
        return self.rows.filter("side = 'test'")


@dataclass(frozen=True)
class ValidationSplit:
    """Training rows labelled by `role`: 'fit' for earlier rows and 'validation' for the most recent."""

    rows: DataFrame
    n_fit: int
    n_validation: int

    @property
    def fit(self) -> DataFrame:
        """The rows used to fit the model."""
        return self.rows.filter("role = 'fit'")


def _validate_fraction(fraction: float) -> None:
    if not 0 < fraction < 1:
        raise ValueError(
            f"The fraction must be strictly between 0 and 1, not {fraction}."
        )


def temporal_split(
    df: DataFrame, time_column: str = "sold_at", test_fraction: float = TEST_FRACTION
) -> TemporalSplit:
    """Hold out the most recent `test_fraction` of rows. All rows tied at the cutoff timestamp go to the test set."""
    _validate_fraction(test_fraction)
    cutoff = find_timestamp_at_rank(
        df, time_column, lambda n: min(int(n * (1 - test_fraction)), n - 1)
    )
    if cutoff is None:
        return TemporalSplit(with_columns(df, side="'test'"), None, 0, 0)
    split_df = with_columns(
        df, side=f"IF({time_column} < {cutoff.instant}, 'train', 'test')"
    )
    return TemporalSplit(
        split_df, cutoff.micros, cutoff.n_before, cutoff.n_rows - cutoff.n_before
    )


def validation_split(
    train: DataFrame,
    time_column: str = "sold_at",
    fit_fraction: float = FIT_FRACTION,
    key: Sequence[str] = SALE_KEY,
) -> ValidationSplit:
    """Split into fit and validation sets, ordered by time and then unique key. Tied timestamps can span both sets."""
    _validate_fraction(fit_fraction)
    boundary = find_timestamp_at_rank(
        train, time_column, lambda n: int(n * fit_fraction)
    )
    if boundary is None:
        return ValidationSplit(with_columns(train, role="'validation'"), 0, 0)
    is_fit = F.expr(f"{time_column} < {boundary.instant}")
    if boundary.position > boundary.n_before:
        is_tied = F.expr(f"{time_column} = {boundary.instant}")
        first_validation_row = find_row_at_rank(
            train.filter(is_tied).select(*key), boundary.position - boundary.n_before
        )
        boundary_key = F.struct(
            *(F.lit(first_validation_row[column]).alias(column) for column in key)
        )
        is_fit = is_fit | (is_tied & (F.struct(*key) < boundary_key))
    split_df = train.withColumn("role", F.when(is_fit, "fit").otherwise("validation"))
    return ValidationSplit(
        split_df, boundary.position, boundary.n_rows - boundary.position
    )


def audit_split(df: DataFrame, time_column: str = "sold_at") -> DataFrame:
    """Return one row with the row count and time range of each `side`, and whether the ranges touch or overlap."""
    splits = ("train", "test")
    split_stats = df.selectExpr(
        *(f"count_if(side = '{split}') AS n_{split}" for split in splits),
        *(
            f"{agg_func}(IF(side = '{split}', {time_column}, NULL)) AS {split}_{suffix}"
            for split in splits
            for agg_func, suffix in (("min", "first"), ("max", "last"))
        ),
    )
    return with_columns(
        split_stats,
        test_share="try_divide(n_test, n_train + n_test)",
        leak="coalesce(test_first <= train_last, false)",
    )


def require_no_leak(df: DataFrame, time_column: str = "sold_at") -> DataFrame:
    """Eagerly evaluate `audit_split` and return its result; raise `TemporalLeakError` if it detects leakage."""
    audit = audit_split(df, time_column).toArrow()
    (result,) = audit.to_pylist()
    if result["leak"]:
        raise TemporalLeakError(
            f"Testing starts at {result['test_first']}, but training ends at {result['train_last']}."
        )
    return df.sparkSession.createDataFrame(audit)


def estimate_cutoff(
    df: DataFrame,
    time_column: str = "sold_at",
    test_fraction: float = TEST_FRACTION,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Return one row with a sketch-based cutoff and the exact resulting split sizes, or no rows for empty input."""
    _validate_fraction(test_fraction)
    micros = f"double(unix_micros({time_column}))"
    (estimate,) = collect_aggregates(
        df,
        f"percentile_approx({micros}, {double(1 - test_fraction)}, {round(1 / rank_error)})",
    )
    is_train = f"{micros} < {double(estimate or 0)}"
    split_stats = df.selectExpr(
        "count(*) AS n",
        f"min(IF({is_train}, NULL, {time_column})) AS cutoff",
        f"count_if({is_train}) AS n_train",
        f"count_if(NOT {is_train}) AS n_test",
        f"max(IF({is_train}, {time_column}, NULL)) AS train_last",
    )
    return split_stats.filter("n > 0")
