"""Pre-training feature profiling: value counts, distributions, correlations and relationships with the targets."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from salelens.functions.syntax import double, is_one_of, lookup
from salelens.operators.binning import hexbin_counts, histograms
from salelens.operators.frames import (
    aggregate,
    broadcast_if_small,
    create_small_dataframe,
    unpivot_categoricals,
    stack_expr,
    with_columns,
)
from salelens.operators.moments import Moments, collect_moments
from salelens.operators.quantiles import Quantile, aggregate_with_quantiles
from salelens.schemas import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    SMALL_CATEGORIES,
    TARGETS,
)

COUNTED_FEATURES = (*SMALL_CATEGORIES, "def_index")
CORRELATED_COLUMNS = (*NUMERIC_FEATURES, *TARGETS)

# Box plot whiskers extend at most this many interquartile ranges beyond the quartiles.
_WHISKER_IQR_MULTIPLIER = 1.5

_CORRELATION_SCHEMA = {
    "feature_x": "STRING",
    "feature_y": "STRING",
    "n": "BIGINT",
    "covariance": "DOUBLE",
    "r": "DOUBLE",
}


def value_counts(features: DataFrame, top_weapons: int = 20) -> DataFrame:
    """Return ranked row counts for each level of the low-cardinality features and the most frequent weapon types."""
    counts = aggregate(
        unpivot_categoricals(features, COUNTED_FEATURES),
        ["feature", "level"],
        "count(*) AS n",
    )
    ranked = with_columns(
        counts, rank="row_number() OVER (PARTITION BY feature ORDER BY n DESC, level)"
    )
    return ranked.filter(f"feature != 'def_index' OR rank <= {top_weapons}")


def cardinalities(
    features: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Return the exact distinct count of each column, counting null as a value."""
    levels = unpivot_categoricals(features, columns).distinct()
    counts = levels.selectExpr(
        *(f"count_if(feature = '{name}') AS {name}" for name in columns)
    )
    return counts.selectExpr(
        stack_expr({"feature": f"'{name}'", "n_distinct": name} for name in columns)
    )


def feature_health(
    features: DataFrame, min_set_share: float = 0.05, min_level_count: int = 200
) -> DataFrame:
    """Flag features that are constant, are sparse, or have a level with too few rows to train on."""

    def build_feature_exprs(name: str) -> dict[str, str]:
        is_categorical = name in CATEGORICAL_FEATURES
        return {
            "feature": f"'{name}'",
            "level": f"string({name if is_categorical else 'NULL'})",
            "value": "0D" if is_categorical else f"double({name})",
            "is_set": (
                f"{name} != 'none'"
                if FEATURES[name] == "STRING"
                else f"double({name}) != 0"
            ),
        }

    level_stats = aggregate(
        features.selectExpr(
            stack_expr(
                map(build_feature_exprs, (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES))
            )
        ),
        ["feature", "level"],
        "count(*) AS size",
        "count_if(is_set) AS size_set",
        "min(value) = max(value) AS has_one_value",
    )
    smallest_level_count = "min(IF(level IS NULL, NULL, size))"
    return aggregate(
        level_stats,
        ["feature"],
        "sum(size) AS n",
        "count(*) = 1 AND bool_and(has_one_value) AS is_constant",
        "sum(size_set) AS n_set",
        "sum(size_set) / sum(size) AS set_share",
        f"sum(size_set) / sum(size) < {double(min_set_share)} AS is_sparse",
        f"{smallest_level_count} AS smallest_level_n",
        f"{smallest_level_count} < {min_level_count} AS has_thin_level",
    )


def feature_histograms(features: DataFrame, bins: int = 100) -> DataFrame:
    """Compute a histogram of each numeric feature."""
    return histograms(features, NUMERIC_FEATURES, bins, "feature")


def feature_densities(features: DataFrame) -> DataFrame:
    """Compute hexbin counts of each numeric feature against each target."""
    return hexbin_counts(features, NUMERIC_FEATURES, TARGETS)


def correlation_matrix(
    features: DataFrame, columns: Sequence[str] = CORRELATED_COLUMNS
) -> DataFrame:
    """Compute sample covariance and Pearson's r for every ordered column pair in one pass; null where undefined."""
    moments = collect_moments(features, columns).get(0)
    n = moments.n if moments else 0
    records = [
        (
            x,
            y,
            n,
            *(_covariance_and_correlation(moments, i, j) if n >= 2 else (None, None)),
        )
        for i, x in enumerate(columns)
        for j, y in enumerate(columns)
    ]
    return create_small_dataframe(features.sparkSession, records, _CORRELATION_SCHEMA)


def _covariance_and_correlation(
    moments: Moments, i: int, j: int
) -> tuple[float, float | None]:
    scale = math.sqrt(moments.scatter[i, i]) * math.sqrt(moments.scatter[j, j])
    if (
        moments.low[i] == moments.high[i]
        or moments.low[j] == moments.high[j]
        or not scale
    ):
        return 0.0, None
    return moments.scatter[i, j] / (moments.n - 1), max(
        -1.0, min(1.0, moments.scatter[i, j] / scale)
    )


def target_correlations(correlations: DataFrame) -> DataFrame:
    """Rank the numeric features by absolute correlation with each target, given a `correlation_matrix` result."""
    pairs = correlations.filter(is_one_of("feature_y", TARGETS)).filter(
        is_one_of("feature_x", NUMERIC_FEATURES)
    )
    # Round so that floating-point error from the summation order does not break ties.
    rank = "row_number() OVER (PARTITION BY feature_y ORDER BY round(abs(r), 12) DESC NULLS LAST, feature_x)"
    return pairs.selectExpr(
        "feature_y AS target", "feature_x AS feature", "n", "r", f"{rank} AS rank"
    )


def _target_quantiles_by_level(
    levels: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute `n` and the named quantiles per target, feature and level. Both targets share the same scans."""
    quantile_specs = {
        f"{target}_{name}": Quantile(target, q)
        for target in TARGETS
        for name, q in quantiles.items()
    }
    unpivot_expr = stack_expr(
        {"target": f"'{target}'", "feature": "feature", "level": "level", "n": "n"}
        | {name: f"{target}_{name}" for name in quantiles}
        for target in TARGETS
    )
    return aggregate_with_quantiles(
        levels, ["feature", "level"], quantile_specs, n="count(*)"
    ).selectExpr(unpivot_expr)


def category_medians(features: DataFrame) -> DataFrame:
    """Rank the levels of each low-cardinality feature by the exact median of each target."""
    medians = _target_quantiles_by_level(
        unpivot_categoricals(features, SMALL_CATEGORIES, *TARGETS), {"median": 0.5}
    )
    return with_columns(
        medians,
        rank="row_number() OVER (PARTITION BY target, feature ORDER BY median DESC, level)",
    )


def category_box_stats(features: DataFrame) -> DataFrame:
    """Compute box plot statistics per target and level: exact quartiles, whiskers and outlier count."""
    levels = unpivot_categoricals(features, SMALL_CATEGORIES, *TARGETS)
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    level_quartiles = broadcast_if_small(_target_quantiles_by_level(levels, quartiles))
    target_value = lookup("target", {target: target for target in TARGETS})
    fence_offset = f"{double(_WHISKER_IQR_MULTIPLIER)} * (q3 - q1)"
    inlier_value = f"IF(value >= q1 - {fence_offset} AND value <= q3 + {fence_offset}, value, NULL)"
    return aggregate(
        with_columns(
            levels.join(level_quartiles, ["feature", "level"]), value=target_value
        ),
        ["target", "feature", "level"],
        "count(*) AS n",
        f"least(min({inlier_value}), min(q1)) AS whisker_low",
        *(f"min({name}) AS {name}" for name in quartiles),
        f"greatest(max({inlier_value}), min(q3)) AS whisker_high",
        f"count(*) - count({inlier_value}) AS n_outliers",
    )
