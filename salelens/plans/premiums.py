"""Queries that attribute price premiums to patterns, attachments and wear."""

from pyspark.sql import DataFrame, SparkSession

from salelens.operators import pattern_tiers, premiums
from salelens.operators.frames import with_columns
from salelens.operators.splits import validation_split
from salelens.plans.inputs import Inputs
from salelens.schemas import ITEM_KEY, SALE_KEY
from salelens.sources.scratch import materialize


def pattern_premium_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the premium as a function of fade and blue-gem scores."""
    features = Inputs(spark, data_dir).features(
        "fade_type", "fade_pct", "blue_gem_playside", "target_c"
    )
    return premiums.pattern_premium_curve(features)


def sticker_wear_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the interaction effect of sticker value and low wear on the premium."""
    features = Inputs(spark, data_dir).features(
        "float_position_in_bucket", "sticker_to_base_ratio", "target_c"
    )
    return premiums.sticker_wear_interaction(features)


def matched_sticker_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the premium for multiple copies of the same sticker."""
    columns = ("n_stickers", "set_size", "sticker_to_base_ratio", "target_c")
    return premiums.matched_sticker_sets(
        Inputs(spark, data_dir).materialized_features(*columns)
    )


def attachment_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage, price and the associated sale premium for each sticker and keychain."""
    return premiums.attachment_premium(
        Inputs(spark, data_dir).materialized_features(*premiums.ATTACHMENT_COLUMNS)
    )


def paint_seed_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paint seeds that sell at a premium over others of the same weapon and finish."""
    features = Inputs(spark, data_dir).materialized_features(
        *pattern_tiers.PATTERN_KEY, "target_c"
    )
    return premiums.paint_seed_premium(features)


def phase_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare premiums across paint indexes that share a market hash name."""
    return premiums.phase_premium(
        Inputs(spark, data_dir).materialized_features(*ITEM_KEY, "target_b")
    )


def pattern_tier_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each eligible sale with its collector pattern tier from the manually maintained lookup table."""
    inputs = Inputs(spark, data_dir)
    sales = inputs.features(*SALE_KEY, "def_index", "paint_seed")
    return pattern_tiers.with_pattern_tier(
        sales, pattern_tiers.get_latest_pattern_tiers(inputs.tier_entries)
    )


def learned_pattern_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each eligible sale with a tier learned from pattern scores and from prices in the fit set."""
    split = Inputs(spark, data_dir).split(*SALE_KEY, *pattern_tiers.TIER_INPUT_COLUMNS)
    tier_inputs = validation_split(split.train).rows.unionByName(
        with_columns(split.test, role="'test'")
    )
    sales = split.rows.select(*SALE_KEY, "side", "def_index", "paint_seed")
    return pattern_tiers.with_pattern_tier(
        sales, materialize(pattern_tiers.learn_pattern_tiers(tier_inputs))
    )


def weekly_appraisal_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the appraisal error against sale prices, per week and weapon type."""
    features = Inputs(spark, data_dir).materialized_features(
        "def_index", "sold_at", "target_c"
    )
    return premiums.weekly_appraisal_error(features)
