"""Queries that run individual job steps over full tables, for tracing value lineage and debugging missing rows."""

from pyspark.sql import DataFrame, SparkSession

from salelens.functions.dates import SOLD_MONTH
from salelens.functions.names import request_path
from salelens.functions.prices import PRICE_COLUMNS, RATIOS, usd
from salelens.jobs.tables import EXPLORATION_COLUMNS
from salelens.models import saved
from salelens.operators import feature_profile, feed, price_profile, watchlist
from salelens.operators.features import source_columns
from salelens.operators.frames import aggregate, stack_expr, with_columns
from salelens.plans.feed import flatten_sales
from salelens.plans.inputs import Inputs
from salelens.plans.profiling import (
    correlation_matrix,
    distribution_stats,
    value_counts,
)
from salelens.plans.scoring import model_metrics
from salelens.plans.watchlist import watchlist_rotation
from salelens.schemas import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    SALE_KEY,
    SALES,
    SMALL_CATEGORIES,
    TARGETS,
)


def request_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL-encoded path and request count for each requested item."""
    group_keys = ["market_hash_name", "coalesce(paint_index, 0) AS paint_index"]
    request_counts = aggregate(
        Inputs(spark, data_dir).responses, group_keys, "count(*) AS n_requests"
    )
    return with_columns(request_counts, request_path=request_path())


def empty_reference_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each valid record has reference prices, treating a missing or empty reference as null."""
    records = feed.valid_records(Inputs(spark, data_dir).responses)
    return records.selectExpr(
        "response_id", "pos", "sale.reference IS NOT NULL AS has_reference"
    )


def reject_bad_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingest outcome of each response without writing any data."""
    return feed.outcomes(feed.validate_responses(Inputs(spark, data_dir).responses))


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the daily ingest, returning its report per watchlist entry without writing any data."""
    return watchlist.ingest_report(
        watchlist_rotation(spark, data_dir), reject_bad_responses(spark, data_dir)
    )


def drop_unpriced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted records to load, dropping those without reference prices."""
    return _select_flattened_sales(spark, data_dir, *SALE_KEY, *PRICE_COLUMNS)


def contract_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optional fields of each loaded record, with defaults applied."""
    return _select_flattened_sales(
        spark,
        data_dir,
        "size(stickers) AS n_stickers",
        "ref_float_factor",
        "ref_keychain_price",
    )


def ingest_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion timestamp (version) and snapshot date of each loaded record."""
    return _select_flattened_sales(spark, data_dir, "_ingested_at", "_snapshot_date")


def parse_sold_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed timestamp of each loaded sale."""
    return _select_flattened_sales(spark, data_dir, "sold_at")


def normalize_stickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each loaded sale into one row per normalized sticker, with its array position."""
    stickers = _select_flattened_sales(
        spark, data_dir, "posexplode(stickers) AS (place, sticker)"
    )
    return stickers.select("response_id", "pos", "place", "sticker.*")


def first_keychain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first keychain of each loaded sale, which is the only one stored."""
    return _select_flattened_sales(
        spark,
        data_dir,
        "keychain_id",
        "keychain_pattern",
        "keychain_name",
        "keychain_ref_price",
    )


def fade_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fade score of each loaded sale, if present."""
    return _select_flattened_sales(
        spark, data_dir, "fade_pct", "fade_rank", "fade_type"
    )


def blue_gem_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schemaless pattern data of each loaded sale as the stored JSON string."""
    return _select_flattened_sales(spark, data_dir, "blue_gem")


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month partition key of each current sale."""
    return with_columns(
        Inputs(spark, data_dir).sales(*SALE_KEY, "sold_at"), sold_month=SOLD_MONTH
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five current sales, ordered by key."""
    return Inputs(spark, data_dir).sales(*SALES).orderBy(*SALE_KEY).limit(5)


def eda_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the input columns for exploratory price analysis from the current sales."""
    return Inputs(spark, data_dir).derived(*EXPLORATION_COLUMNS)


def feature_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the source columns for feature engineering from the current sales."""
    return Inputs(spark, data_dir).sales(*source_columns(FEATURES)).drop("id")


def cents_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the prices of each current sale from cents to USD."""
    sales = Inputs(spark, data_dir).sales(*SALE_KEY, *PRICE_COLUMNS)
    return sales.selectExpr(
        *SALE_KEY, *(f"{usd(column)} AS {column}_usd" for column in PRICE_COLUMNS)
    )


def positive_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current sales with positive prices."""
    return Inputs(spark, data_dir).priced_sales(*SALE_KEY, *PRICE_COLUMNS)


def price_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both price ratios for each current sale, or null where the reference price is 0."""
    return Inputs(spark, data_dir).derived(*SALE_KEY, *RATIOS)


def apex_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that pass the outlier filter, with their price ratios."""
    return Inputs(spark, data_dir).features(*SALE_KEY, *RATIOS)


def log_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both log-transformed targets for each eligible sale."""
    return Inputs(spark, data_dir).features(*SALE_KEY, *TARGETS)


def impute_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optional features of each current sale, with missing values imputed."""
    return Inputs(spark, data_dir).derived(
        *SALE_KEY, "fade_pct", "fade_rank", "fade_type", "keychain_ref_price"
    )


def wear_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each current sale's float value within its wear bucket."""
    return Inputs(spark, data_dir).derived(
        *SALE_KEY, "wear_name", "float_value", "float_position_in_bucket"
    )


def sticker_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sticker count for each current sale."""
    return Inputs(spark, data_dir).derived(*SALE_KEY, "n_stickers")


def sticker_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total sticker value for each current sale."""
    return Inputs(spark, data_dir).derived(*SALE_KEY, "total_sticker_value")


def sticker_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum sticker value for each current sale."""
    return Inputs(spark, data_dir).derived(*SALE_KEY, "max_sticker_value")


def sticker_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of sticker value to base price for each current sale, or null where the base price is 0."""
    return Inputs(spark, data_dir).derived(*SALE_KEY, "sticker_to_base_ratio")


def blue_gem_playside(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current sale's pattern JSON and the playside score extracted from it."""
    return Inputs(spark, data_dir).derived(*SALE_KEY, "blue_gem", "blue_gem_playside")


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the feature table to one row per sale and column, with its profiling role and its value or level."""
    roles = {
        **dict.fromkeys(NUMERIC_FEATURES, "numeric"),
        **dict.fromkeys(TARGETS, "target"),
        **dict.fromkeys(CATEGORICAL_FEATURES, "large_category"),
        **dict.fromkeys(SMALL_CATEGORIES, "small_category"),
    }
    unpivot_expr = stack_expr(
        {
            "feature": f"'{name}'",
            "role": f"'{role}'",
            "value": f"double({'NULL' if name in CATEGORICAL_FEATURES else name})",
            "level": f"string({name if name in CATEGORICAL_FEATURES else 'NULL'})",
        }
        for name, role in roles.items()
    )
    return (
        Inputs(spark, data_dir)
        .features(*SALE_KEY, *roles)
        .selectExpr(*SALE_KEY, unpivot_expr)
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histograms of all ratios, targets and numeric features in one DataFrame."""
    features = Inputs(spark, data_dir).materialized_features(
        *price_profile.RATIO_SERIES, *NUMERIC_FEATURES
    )
    return price_profile.ratio_histograms(features).union(
        feature_profile.feature_histograms(features)
    )


def log_transform_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether to log-transform each ratio, with the max-to-median ratio and skewness used to decide."""
    return distribution_stats(spark, data_dir).select(
        "ratio", "scope", "max_to_median", "skew", "use_log"
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent weapon types."""
    weapon_counts = value_counts(spark, data_dir).filter("feature = 'def_index'")
    return weapon_counts.selectExpr("rank", "int(level) AS def_index", "n")


def covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise sample covariance of all numeric features and targets."""
    return correlation_matrix(spark, data_dir).drop("r")


def rmse_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's log-space root mean squared error on the test set."""
    return _squared_errors(spark, data_dir).select("model_id", "target", "rmse_log")


def mdape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's median absolute percentage error on the test set."""
    return model_metrics(spark, data_dir).select("model_id", "target", "mdape")


def baseline_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's relative reduction in test error over the naive baseline."""
    return _squared_errors(spark, data_dir).select(
        "model_id", "target", "baseline_rmse", "lift"
    )


def _squared_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return saved.squared_errors(inputs.split(*saved.SCORING_COLUMNS).test, inputs.store)


def _select_flattened_sales(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return flatten_sales(spark, data_dir).selectExpr("response_id", "pos", *columns)
