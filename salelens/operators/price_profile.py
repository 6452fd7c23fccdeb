"""Profile price and price ratio distributions to guide outlier removal and log transforms before modelling."""

from pyspark.sql import DataFrame

from salelens.functions.dates import SOLD_MONTH
from salelens.functions.prices import (
    OUTLIER_RATIO_THRESHOLD,
    HAS_POSITIVE_PRICES,
    RATIOS,
    usd,
)
from salelens.functions.syntax import array, double, double_array
from salelens.operators.binning import histograms
from salelens.operators.feed_audit import MIN_RATIOS
from salelens.operators.frames import aggregate, stack_expr
from salelens.operators.quantiles import Quantile, aggregate_with_quantiles, median
from salelens.schemas import ITEM_KEY, SALE_KEY, TARGETS

# A ratio is modelled in log space if it exceeds either heavy-tail threshold.
HEAVY_TAIL_MAX_TO_MEDIAN = 5
HEAVY_TAIL_SKEW = 1.5

RATIO_SERIES = (*RATIOS, *TARGETS)

_PRICE_CHECK_COLUMNS = {
    "price": "price",
    "base": "ref_base_price",
    "predicted": "ref_predicted_price",
}


def quality_report(sales: DataFrame) -> DataFrame:
    """Return one row counting the sales with a non-positive price or reference price, and the remaining valid ones."""
    counts = sales.selectExpr(
        "count(*) AS n_sales",
        *(
            f"count_if({column} <= 0) AS n_bad_{name}"
            for name, column in _PRICE_CHECK_COLUMNS.items()
        ),
        f"count_if({HAS_POSITIVE_PRICES}) AS n_kept",
    )
    share_exprs = (
        f"try_divide(n_bad_{name}, n_sales) AS share_bad_{name}"
        for name in _PRICE_CHECK_COLUMNS
    )
    return counts.selectExpr("* EXCEPT (n_kept)", *share_exprs, "n_kept")


def _is_apex(threshold: float) -> str:
    return f"greatest(ratio_b, ratio_c) > {double(threshold)}"


def apex_counts(
    ratios: DataFrame, threshold: float = OUTLIER_RATIO_THRESHOLD
) -> DataFrame:
    """Return one row counting the outliers above the threshold on each ratio and on either, and the retained sales."""
    return ratios.selectExpr(
        "count(*) AS n_priced",
        f"count_if(ratio_b > {double(threshold)}) AS n_apex_b",
        f"count_if(ratio_c > {double(threshold)}) AS n_apex_c",
        f"count_if({_is_apex(threshold)}) AS n_removed",
        f"count_if(NOT {_is_apex(threshold)}) AS n_kept",
    )


def top_apex_sales(
    ratios: DataFrame, threshold: float = OUTLIER_RATIO_THRESHOLD, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` largest outliers for each ratio. Spark applies the limit per partition before the shuffle."""
    unpivoted = ratios.selectExpr(
        stack_expr({"ratio": f"'{name}'", "value": name} for name in RATIOS), "*"
    )
    rank_expr = f"row_number() OVER (PARTITION BY ratio ORDER BY value DESC, {', '.join(SALE_KEY)})"
    ranked = unpivoted.filter(f"value > {double(threshold)}").selectExpr(
        "ratio", f"{rank_expr} AS rank", *SALE_KEY, "wear_name", "float_value", *RATIOS
    )
    return ranked.filter(f"rank <= {top_n}")


def _unpivot_ratios_by_scope(ratios: DataFrame, threshold: float) -> DataFrame:
    """Unpivot each ratio into `value` under scope 'all' and, for non-outlier sales, also under scope 'no_apex'."""
    unpivot_expr = stack_expr(
        {"ratio": f"'{name}'", "scope": f"'{scope}'", "value": name}
        for name in RATIOS
        for scope in ("all", "no_apex")
    )
    return ratios.selectExpr(unpivot_expr, f"{_is_apex(threshold)} AS is_apex").filter(
        "scope = 'all' OR NOT is_apex"
    )


def ratio_statistics(
    ratios: DataFrame, threshold: float = OUTLIER_RATIO_THRESHOLD
) -> DataFrame:
    """Compute exact quartiles, population moments and a `use_log` flag for both ratios, with and without outliers."""
    statistics = aggregate_with_quantiles(
        _unpivot_ratios_by_scope(ratios, threshold),
        ["ratio", "scope"],
        {
            "p25": Quantile("value", 0.25),
            "median": median("value"),
            "p75": Quantile("value", 0.75),
        },
        n="count(*)",
        min_value="min(value)",
        max_value="max(value)",
        mean="avg(value)",
        std="IF(min(value) < max(value), stddev_pop(value), 0D)",
        skew="IF(min(value) < max(value), skewness(value), NULL)",
        kurtosis="IF(min(value) < max(value), kurtosis(value), NULL)",
    )
    is_heavy_tailed = f"max_to_median > {HEAVY_TAIL_MAX_TO_MEDIAN} OR abs(skew) > {double(HEAVY_TAIL_SKEW)}"
    return statistics.selectExpr(
        "ratio",
        "scope",
        "n",
        "min_value",
        "p25",
        "median",
        "p75",
        "max_value",
        "try_divide(max_value, median) AS max_to_median",
        "mean",
        "std",
        "skew",
        "kurtosis",
        f"coalesce({is_heavy_tailed}, false) AS use_log",
    )


def estimate_ratio_quantiles(
    ratios: DataFrame,
    percentiles: tuple[int, ...] = (1, 25, 50, 75, 99),
    rank_error: float = 0.0002,
    threshold: float = OUTLIER_RATIO_THRESHOLD,
) -> DataFrame:
    """Estimate percentiles of both ratios, with and without outliers, in a single pass using mergeable sketches."""
    percentile_expr = f"percentile_approx(value, {double_array(pct / 100 for pct in percentiles)}, {round(1 / rank_error)})"
    summary = aggregate(
        _unpivot_ratios_by_scope(ratios, threshold),
        ["ratio", "scope"],
        "count(*) AS n",
        f"{percentile_expr} AS estimates",
    )
    return summary.selectExpr(
        "*", "posexplode(estimates) AS (place, estimate)"
    ).selectExpr(
        "ratio",
        "scope",
        f"{array(map(str, percentiles))}[place] AS pct",
        "n",
        "estimate",
    )


def ratio_histograms(valid_sales: DataFrame, bins: int = 200) -> DataFrame:
    """Compute histograms of both ratios, raw and log-transformed."""
    return histograms(valid_sales, RATIO_SERIES, bins, "series")


def item_price_summary(sales: DataFrame) -> DataFrame:
    """Return each item's price range and exact median in USD, with its first and last sale timestamps."""
    summary = aggregate_with_quantiles(
        sales,
        ITEM_KEY,
        {"median_usd": median(usd("price"))},
        n_sales="count(*)",
        min_usd=usd("min(price)"),
        max_usd=usd("max(price)"),
        first_sold_at="min(sold_at)",
        last_sold_at="max(sold_at)",
    )
    return summary.selectExpr(
        *ITEM_KEY,
        "n_sales",
        "min_usd",
        "median_usd",
        "max_usd",
        "try_divide(max_usd, median_usd) AS max_to_median",
        "first_sold_at",
        "last_sold_at",
    )


def item_ratio_summary(ratios: DataFrame) -> DataFrame:
    """Return the range, exact median and heavy-tail flag of `ratio_c` for each item with enough appraised sales."""
    summary = aggregate_with_quantiles(
        ratios.filter("ratio_c IS NOT NULL"),
        ITEM_KEY,
        {"median_ratio": median("ratio_c")},
        n_sales="count(*)",
        min_ratio="min(ratio_c)",
        max_ratio="max(ratio_c)",
    )
    return summary.filter(f"n_sales >= {MIN_RATIOS}").selectExpr(
        *ITEM_KEY,
        "n_sales",
        "min_ratio",
        "median_ratio",
        "max_ratio",
        "try_divide(max_ratio, median_ratio) AS max_to_median",
        f"coalesce(max_to_median > {HEAVY_TAIL_MAX_TO_MEDIAN}, false) AS use_log",
    )


def estimate_item_medians(sales: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate each item's monthly median price and premium in a single pass using mergeable sketches."""
    accuracy = round(1 / rank_error)
    return aggregate(
        sales.filter("price > 0 AND ref_predicted_price > 0"),
        [*ITEM_KEY, f"{SOLD_MONTH} AS sold_month"],
        "count(*) AS n",
        "min(price) AS min_price",
        "max(price) AS max_price",
        f"percentile_approx(double(price), 0.5, {accuracy}) AS median_price",
        f"percentile_approx({RATIOS['ratio_c']}, 0.5, {accuracy}) AS median_ratio",
    )
