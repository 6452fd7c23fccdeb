"""Derive model features and log targets from sales using a filter and a projection, with no shuffle or Python UDFs."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame

from salelens.functions import items
from salelens.functions.prices import (
    OUTLIER_RATIO_THRESHOLD,
    HAS_POSITIVE_PRICES,
    LOG_TARGETS,
    PRICE_COLUMNS,
    RATIOS,
    is_valid_for_training,
)
from salelens.operators.versions import current_sales
from salelens.schemas import FEATURES, SALE_KEY, TARGETS


class DerivedColumn(NamedTuple):
    """A derived column's SQL expression and its source columns in the sales table, excluding the price columns."""

    expression: str
    reads: tuple[str, ...] = ()


# Columns not listed here are passed through from the sales table.
DERIVED_COLUMNS = {
    **{
        name: DerivedColumn(expression)
        for name, expression in (RATIOS | LOG_TARGETS).items()
    },
    "float_position_in_bucket": DerivedColumn(
        items.wear_position(), ("float_value", "wear_name")
    ),
    "n_stickers": DerivedColumn(items.sticker_count(), ("stickers",)),
    "total_sticker_value": DerivedColumn(items.sticker_total(), ("stickers",)),
    "max_sticker_value": DerivedColumn(items.sticker_max(), ("stickers",)),
    "sticker_to_base_ratio": DerivedColumn(
        f"try_divide({items.sticker_total()}, ref_base_price)", ("stickers",)
    ),
    "set_size": DerivedColumn(items.largest_sticker_set(), ("stickers",)),
    "fade_pct": DerivedColumn("coalesce(fade_pct, float(0))", ("fade_pct",)),
    "fade_rank": DerivedColumn("coalesce(fade_rank, 0)", ("fade_rank",)),
    "fade_type": DerivedColumn("coalesce(fade_type, 'none')", ("fade_type",)),
    "blue_gem_playside": DerivedColumn(items.blue_gem_playside(), ("blue_gem",)),
    "keychain_ref_price": DerivedColumn(
        "coalesce(keychain_ref_price, 0)", ("keychain_ref_price",)
    ),
}


def build_select_exprs(columns: Collection[str]) -> list[str]:
    """Build the select expressions for the given features, ratios, targets and pass-through columns."""
    return [
        (
            f"{DERIVED_COLUMNS[name].expression} AS {name}"
            if name in DERIVED_COLUMNS
            else name
        )
        for name in columns
    ]


def derive_columns(sales: DataFrame, columns: Collection[str]) -> DataFrame:
    """Compute the given columns for every sale, without filtering."""
    return sales.selectExpr(*build_select_exprs(columns))


def source_columns(columns: Collection[str]) -> list[str]:
    """Return the sales columns needed to compute the given columns and apply the price filters."""
    dependencies = (
        source
        for name in columns
        for source in (
            DERIVED_COLUMNS[name].reads if name in DERIVED_COLUMNS else [name]
        )
    )
    return list(dict.fromkeys([*PRICE_COLUMNS, *dependencies]))


def build_features(
    sales: DataFrame,
    columns: Collection[str] = tuple(FEATURES),
    threshold: float = OUTLIER_RATIO_THRESHOLD,
) -> DataFrame:
    """Compute the given columns for sales with positive prices and no ratio above the threshold."""
    return derive_columns(sales.filter(is_valid_for_training(threshold)), columns)


def build_current_features(
    versions: DataFrame,
    columns: Collection[str] = tuple(FEATURES),
    threshold: float = OUTLIER_RATIO_THRESHOLD,
) -> DataFrame:
    """Apply `build_features` to the current version of each sale in a log, reading only the required columns."""
    return build_features(
        current_sales(versions, source_columns(columns)), columns, threshold
    )


def get_or_build_features(
    sales: DataFrame,
    columns: Collection[str],
    threshold: float = OUTLIER_RATIO_THRESHOLD,
) -> DataFrame:
    """Select features from the stored feature table, which was filtered at build time, or build them from a sales log.

    Reading the feature table is much cheaper because it avoids the shuffle needed to find the current versions.
    """
    is_feature_table = FEATURES.keys() <= set(sales.columns)
    return (
        sales.select(*columns)
        if is_feature_table
        else build_current_features(sales, columns, threshold)
    )


def current_priced_sales(versions: DataFrame, columns: Collection[str]) -> DataFrame:
    """Compute the given columns for each current sale with positive prices, including outliers."""
    return derive_columns(
        current_sales(versions, source_columns(columns)).filter(HAS_POSITIVE_PRICES),
        columns,
    )


def build_feature_changes(
    sales: DataFrame, threshold: float = OUTLIER_RATIO_THRESHOLD
) -> DataFrame:
    """Build feature table upserts from new current versions, marking sales invalid for training as `_deleted`."""
    return sales.selectExpr(
        *build_select_exprs(FEATURES),
        "_ingested_at",
        f"NOT {is_valid_for_training(threshold)} AS _deleted",
    )


def build_change_feed(existing_features: DataFrame, changes: DataFrame) -> DataFrame:
    """Classify `build_feature_changes` rows as inserts, updates or deletes, with the old and new target values.

    `existing_features` only needs to contain the changed sales.
    A change counts as an update only if it comes from a later version. Deleting a missing row is a no-op.
    """
    values_expr = f"struct(_ingested_at, sold_at, {', '.join(TARGETS)})"
    new_values = changes.selectExpr(
        *SALE_KEY, f"IF(_deleted, NULL, {values_expr}) AS new"
    )
    old_values = existing_features.selectExpr(*SALE_KEY, f"{values_expr} AS old")
    classified_changes = new_values.join(old_values, list(SALE_KEY), "left").selectExpr(
        *SALE_KEY,
        """CASE
            WHEN old IS NULL AND new IS NOT NULL THEN 'insert'
            WHEN old IS NOT NULL AND new IS NULL THEN 'delete'
            WHEN new._ingested_at > old._ingested_at THEN 'update'
        END AS action""",
        *(
            f"{state}.{target} AS {state}_{target}"
            for state in ("old", "new")
            for target in TARGETS
        ),
        "new.sold_at AS new_sold_at",
    )
    return classified_changes.filter("action IS NOT NULL")
