"""Tree model scoring: fair prices for sales and listings, and feature attribution for predicted premiums."""

import math
from itertools import combinations

from pyspark.sql import DataFrame

from salelens.functions.syntax import double
from salelens.models.trees import TreeModel
from salelens.operators.frames import aggregate, broadcast_if_small, with_columns
from salelens.operators.listings import with_model_inputs
from salelens.operators.premiums import FINISH_KEY

# Feature groups that can add a premium over the plain item, with the baseline values used when a group is absent.
PREMIUM_FEATURE_GROUPS = {
    "sticker": {
        "n_stickers": "0",
        "total_sticker_value": "0",
        "sticker_to_base_ratio": "0",
    },
    "pattern": {
        "fade_pct": "0",
        "fade_rank": "0",
        "fade_type": "'none'",
        "blue_gem_playside": "0",
    },
    "keychain": {"keychain_ref_price": "0"},
}


def with_fair_price(
    df: DataFrame, model: TreeModel | None, reference_price: str
) -> DataFrame:
    """Add `prediction`, `multiplier` and `fair_price` (in cents). Return an empty DataFrame if `model` is None."""
    return _predict_or_empty(df, model).selectExpr(
        "*",
        "exp(prediction) AS multiplier",
        f"exp(prediction) * {reference_price} AS fair_price",
    )


def score_listings(
    listings: DataFrame, sales: DataFrame, model: TreeModel | None
) -> DataFrame:
    """Predict the fair price of each listing that has a reference price, using a model of the premium over base price.

    Listings don't include rarity, so it is looked up from current sales of the same weapon type and finish.
    """
    rarity_df = broadcast_if_small(
        aggregate(sales, FINISH_KEY, "max(rarity) AS rarity")
    )
    enriched_df = with_columns(with_model_inputs(listings), fade_type="'none'").join(
        rarity_df, list(FINISH_KEY), "left"
    )
    return with_fair_price(enriched_df, model, "scm_price").select(
        "listing_id",
        "_snapshot_date",
        "_ingested_at",
        "market_hash_name",
        "price",
        "scm_price",
        "rarity",
        "n_stickers",
        "total_sticker_value",
        "keychain_ref_price",
        "prediction",
        "multiplier",
        "fair_price",
    )


def with_premium_contributions(df: DataFrame, model: TreeModel | None) -> DataFrame:
    """Add `prediction`, `plain_prediction` (all `PREMIUM_FEATURE_GROUPS` absent) and a `<group>_part` per group.

    Each part is the group's Shapley value: its marginal contribution averaged over all group orderings. The parts
    therefore sum to `prediction - plain_prediction`. All subsets are scored within each row, so no shuffle is needed.
    """

    def get_prediction_col(subset: set[str]) -> str:
        return "_".join(["_with", *sorted(subset)])

    def build_shapley_expr(group: str) -> str:
        def shapley_weight(subset: set[str]) -> str:
            return double(
                1
                / len(PREMIUM_FEATURE_GROUPS)
                / math.comb(len(PREMIUM_FEATURE_GROUPS) - 1, len(subset))
            )

        subsets_without_group = (subset for subset in subsets if group not in subset)
        return " + ".join(
            f"{shapley_weight(subset)} * ({get_prediction_col({*subset, group})} - {get_prediction_col(subset)})"
            for subset in subsets_without_group
        )

    subsets = [
        set(groups)
        for size in range(len(PREMIUM_FEATURE_GROUPS) + 1)
        for groups in combinations(PREMIUM_FEATURE_GROUPS, size)
    ]
    for included_groups in subsets:
        overrides = {
            name: value
            for group in PREMIUM_FEATURE_GROUPS.keys() - included_groups
            for name, value in PREMIUM_FEATURE_GROUPS[group].items()
        }
        df = _predict_or_empty(df, model, overrides).withColumnRenamed(
            "prediction", get_prediction_col(included_groups)
        )
    contribution_exprs = {
        f"{group}_part": build_shapley_expr(group) for group in PREMIUM_FEATURE_GROUPS
    }
    contributions_df = with_columns(
        df,
        prediction=get_prediction_col(set(PREMIUM_FEATURE_GROUPS)),
        plain_prediction=get_prediction_col(set()),
        **contribution_exprs,
    )
    return contributions_df.drop(*map(get_prediction_col, subsets))


def _predict_or_empty(
    df: DataFrame, model: TreeModel | None, overrides: dict[str, str] | None = None
) -> DataFrame:
    return (
        model.predict(df, overrides)
        if model
        else with_columns(df, prediction="0D").filter("false")
    )
