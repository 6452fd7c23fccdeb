"""Numeric feature preparation. Scaling statistics and category encodings are fitted on the training set only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from salelens.functions.syntax import double
from salelens.operators.frames import (
    broadcast_if_small,
    unpivot_categoricals,
    collect_aggregates,
    with_columns,
)
from salelens.operators.ranks import with_row_number
from salelens.schemas import MODEL_INPUTS, TREE_CATEGORIES


def design_matrix(df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Select `passthrough_cols`, followed by the numeric features cast to double."""
    return df.selectExpr(
        *passthrough_cols, *(f"double({name}) AS {name}" for name in MODEL_INPUTS)
    )


def standardize(
    df: DataFrame, train: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return `design_matrix` standardised by the training mean and population standard deviation.

    Features that are constant in training are centred but not scaled. Returns no rows if `train` is empty.
    """
    stats_template = (
        "IF(min({0}) = max({0}), array(min({0}), 1D), array(avg({0}), stddev_pop({0})))"
    )
    n_train, *stats = collect_aggregates(
        train,
        "count(*)",
        *(stats_template.format(f"double({name})") for name in MODEL_INPUTS),
    )
    if not n_train:
        return design_matrix(df, passthrough_cols).filter("false")
    scaled_exprs = (
        f"(double({name}) - {double(mean)}) / {double(std or 1)} AS {name}"
        for name, (mean, std) in zip(MODEL_INPUTS, stats)
    )
    return df.selectExpr(*passthrough_cols, *scaled_exprs)


def encode_categoricals(
    df: DataFrame, train: DataFrame, columns: Sequence[str] = TREE_CATEGORIES
) -> DataFrame:
    """Add an ordinal `<column>_code`: 0 to k - 1 for the k values seen in training, and k for unseen values."""
    codes = broadcast_if_small(
        with_row_number(
            unpivot_categoricals(train, columns).distinct(), "feature", "level", "code"
        )
    )
    n_levels = collect_aggregates(
        codes, *(f"count_if(feature = '{name}')" for name in columns)
    )
    encoded = with_columns(
        df, **{f"{name}_level": f"string({name})" for name in columns}
    )
    for name in columns:
        lookup = codes.filter(f"feature = '{name}'").selectExpr(
            f"level AS {name}_level", f"code AS {name}_code"
        )
        encoded = encoded.join(lookup, f"{name}_level", "left")
    code_exprs = (
        f"int(coalesce({name}_code, {unseen_code})) AS {name}_code"
        for name, unseen_code in zip(columns, n_levels)
    )
    return encoded.selectExpr(*df.columns, *code_exprs)
