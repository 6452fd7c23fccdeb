"""Queries that profile prices and features."""

from pyspark.sql import DataFrame, SparkSession

from salelens.functions.prices import PRICE_COLUMNS, RATIOS
from salelens.jobs import reports
from salelens.operators import feature_profile, price_profile
from salelens.plans.inputs import Inputs
from salelens.schemas import (
    CATEGORICAL_FEATURES,
    ITEM_KEY,
    NUMERIC_FEATURES,
    SALE_KEY,
    SMALL_CATEGORIES,
    TARGETS,
)
from salelens.sources.scratch import materialize, new_scratch_path


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current sales with an invalid price."""
    return price_profile.quality_report(Inputs(spark, data_dir).sales(*PRICE_COLUMNS))


def apex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales removed by the outlier filter."""
    return price_profile.apex_counts(Inputs(spark, data_dir).priced_sales(*RATIOS))


def top_apex_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 outliers by ratio of sale price to each reference price."""
    ratios = Inputs(spark, data_dir).priced_sales(
        *SALE_KEY, "wear_name", "float_value", *RATIOS
    )
    return price_profile.top_apex_sales(ratios)


def target_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of both price ratios, raw and log-transformed, after outlier removal."""
    return price_profile.ratio_histograms(
        Inputs(spark, data_dir).materialized_features(*price_profile.RATIO_SERIES)
    )


def distribution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles and moments of both price ratios, with and without outliers (apex sales)."""
    return price_profile.ratio_statistics(
        materialize(Inputs(spark, data_dir).priced_sales(*RATIOS))
    )


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and tail quantiles of both price ratios."""
    return price_profile.estimate_ratio_quantiles(
        Inputs(spark, data_dir).priced_sales(*RATIOS)
    )


def target_eda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full price ratio report, and return the ratio statistics with the log-transform recommendation."""
    return reports.profile_targets(
        Inputs(spark, data_dir).versions, new_scratch_path(spark, "report")
    )


def item_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each item's price history in USD."""
    return price_profile.item_price_summary(
        materialize(Inputs(spark, data_dir).sales(*ITEM_KEY, "price", "sold_at"))
    )


def item_ratio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the ratio of sale price to appraised price for each item."""
    return price_profile.item_ratio_summary(
        materialize(Inputs(spark, data_dir).derived(*ITEM_KEY, "ratio_c"))
    )


def approx_item_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median price and premium per item and month."""
    return price_profile.estimate_item_medians(
        Inputs(spark, data_dir).sales(*ITEM_KEY, *PRICE_COLUMNS, "sold_at")
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per level of each low-cardinality feature, and for the 20 most frequent weapon types."""
    return feature_profile.value_counts(
        Inputs(spark, data_dir).features(*feature_profile.COUNTED_FEATURES)
    )


def cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct values of each categorical feature."""
    return feature_profile.cardinalities(
        Inputs(spark, data_dir).features(*CATEGORICAL_FEATURES)
    )


def feature_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag features that are constant, sparse or have rare levels."""
    return feature_profile.feature_health(
        Inputs(spark, data_dir).features(*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each numeric feature."""
    return feature_profile.feature_histograms(
        Inputs(spark, data_dir).materialized_features(*NUMERIC_FEATURES)
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise covariance and correlation of all numeric features and targets."""
    return feature_profile.correlation_matrix(
        Inputs(spark, data_dir).features(*NUMERIC_FEATURES, *TARGETS)
    )


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric features by their correlation with each target."""
    return feature_profile.target_correlations(correlation_matrix(spark, data_dir))


def hexbin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per hexagonal bin for each pair of numeric feature and target."""
    return feature_profile.feature_densities(
        Inputs(spark, data_dir).materialized_features(*NUMERIC_FEATURES, *TARGETS)
    )


def category_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the levels of each low-cardinality feature, such as wear bucket, by median premium."""
    return feature_profile.category_medians(
        Inputs(spark, data_dir).materialized_features(*SMALL_CATEGORIES, *TARGETS)
    )


def category_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of both targets per level of each low-cardinality feature."""
    features = Inputs(spark, data_dir).materialized_features(
        *SMALL_CATEGORIES, *TARGETS
    )
    return feature_profile.category_box_stats(features)


def feature_eda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full feature report, and return the feature ranking for each target."""
    return reports.profile_features(
        Inputs(spark, data_dir).versions, new_scratch_path(spark, "report")
    )
