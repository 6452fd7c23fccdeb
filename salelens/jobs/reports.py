"""Data profiling reports. Each reads the sales log once and writes each table to a subfolder of the report folder."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salelens.concurrency import run_concurrently
from salelens.functions.prices import (
    OUTLIER_RATIO_THRESHOLD,
    HAS_POSITIVE_PRICES,
    RATIOS,
)
from salelens.operators import feature_profile, price_profile
from salelens.operators.features import (
    build_features,
    derive_columns,
    source_columns,
    get_or_build_features,
)
from salelens.operators.versions import current_sales
from salelens.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, SALE_KEY, TARGETS
from salelens.sources.scratch import stage_to_parquet
from salelens.sources.table import publish_snapshot


def publish_all(
    spark: SparkSession, folder: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Compute and publish the named tables concurrently, and return DataFrames that read the published output."""

    def compute_and_publish(name: str) -> DataFrame:
        return publish_snapshot(builders[name](), f"{folder}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, [partial(compute_and_publish, name) for name in builders]
            ),
        )
    )


def profile_targets(
    versions: DataFrame, report_folder: str, threshold: float = OUTLIER_RATIO_THRESHOLD
) -> DataFrame:
    """Profile price quality, outlier sales and both price ratios; return the statistics and log-transform decision."""
    columns = (*SALE_KEY, "wear_name", "float_value", *RATIOS)
    sales = stage_to_parquet(current_sales(versions, source_columns(columns)))
    ratios = derive_columns(sales.filter(HAS_POSITIVE_PRICES), columns)
    features = build_features(sales, price_profile.RATIO_SERIES, threshold)
    builders = {
        "distribution_stats": lambda: price_profile.ratio_statistics(ratios, threshold),
        "target_histograms": lambda: price_profile.ratio_histograms(features),
        "quality_report": lambda: price_profile.quality_report(sales),
        "apex_counts": lambda: price_profile.apex_counts(ratios, threshold),
        "top_apex_sales": lambda: price_profile.top_apex_sales(ratios, threshold),
    }
    return publish_all(versions.sparkSession, report_folder, builders)[
        "distribution_stats"
    ]


def profile_features(
    sales: DataFrame, report_folder: str, threshold: float = OUTLIER_RATIO_THRESHOLD
) -> DataFrame:
    """Profile feature cardinalities, distributions and correlations; return the correlation ranking per target."""
    features = stage_to_parquet(
        get_or_build_features(
            sales, (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, *TARGETS), threshold
        )
    )
    builders = {
        "category_box_stats": feature_profile.category_box_stats,
        "correlation_matrix": feature_profile.correlation_matrix,
        "hexbin_density": feature_profile.feature_densities,
        "feature_histograms": feature_profile.feature_histograms,
        "value_counts": feature_profile.value_counts,
        "cardinality": feature_profile.cardinalities,
    }
    published = publish_all(
        sales.sparkSession,
        report_folder,
        {name: partial(builder, features) for name, builder in builders.items()},
    )
    ranking = feature_profile.target_correlations(published["correlation_matrix"])
    return publish_snapshot(ranking, f"{report_folder}/target_correlations")
