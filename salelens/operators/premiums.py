"""Price premium analysis by pattern, sticker and keychain, including interactions with wear.

A multiplier is the exponential of the mean or exact median of a log target: the typical price as a multiple of the
reference price.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from salelens.concurrency import run_concurrently
from salelens.functions.dates import SOLD_WEEK
from salelens.functions.metrics import percentage_error
from salelens.functions.syntax import double, let, struct
from salelens.operators.frames import (
    aggregate,
    broadcast_if_small,
    stack_expr,
    with_columns,
)
from salelens.operators.quantiles import aggregate_with_quantiles, median
from salelens.sources.scratch import materialize

FINISH_KEY = ("def_index", "paint_index")
ATTACHMENT_COLUMNS = (
    "stickers",
    "keychain_id",
    "keychain_name",
    "keychain_ref_price",
    "_ingested_at",
    "target_c",
)

_SCORE_BAND_WIDTH = 5
_WEAR_BANDS = 5
# Upper bounds of the bands for the ratio of sticker value to base price; the last band is unbounded.
_STICKER_BAND_EDGES = (0, 0.1, 1, 10)


def pattern_premium_curve(features: DataFrame) -> DataFrame:
    """Compute the premium over the appraisal for each fade and blue-gem score band. Scans the input once."""
    unpivot_expr = stack_expr(
        [
            {
                "pattern": "'fade'",
                "score": "IF(fade_type != 'none', double(fade_pct), NULL)",
            },
            {
                "pattern": "'blue_gem'",
                "score": "IF(blue_gem_playside > 0, blue_gem_playside, NULL)",
            },
        ]
    )
    scores = materialize(
        features.selectExpr(unpivot_expr, "target_c").filter(
            "score >= 0 AND score <= 100"
        )
    )
    band_stats = aggregate_with_quantiles(
        with_columns(
            scores,
            band=f"int(floor(score) DIV {_SCORE_BAND_WIDTH} * {_SCORE_BAND_WIDTH})",
        ),
        ["pattern", "band"],
        {"middle": median("target_c")},
        n="count(*)",
        mean_multiplier="exp(avg(target_c))",
    )
    return band_stats.selectExpr(
        "* EXCEPT (middle)", "exp(middle) AS median_multiplier"
    )


def sticker_wear_interaction(features: DataFrame) -> DataFrame:
    """Compare the premium of each (wear band, sticker band) pair with that expected from the two main effects."""
    wear_band = f"int(least(greatest(float_position_in_bucket * {_WEAR_BANDS}, 0), {_WEAR_BANDS - 1}))"
    sticker_band = " + ".join(
        f"int(sticker_to_base_ratio > {double(edge)})" for edge in _STICKER_BAND_EDGES
    )
    band_totals = aggregate(
        features,
        [f"{wear_band} AS wear_band", f"{sticker_band} AS sticker_band"],
        "count(*) AS n",
        "sum(target_c) AS total",
    )

    def mean_over(window: str) -> str:
        return f"sum(total) OVER ({window}) / sum(n) OVER ({window})"

    expected = f"{mean_over('PARTITION BY wear_band')} + {mean_over('PARTITION BY sticker_band')} - {mean_over('')}"
    # There are at most 25 band pairs, so all three windows can run in a single partition.
    multipliers = band_totals.coalesce(1).selectExpr(
        "wear_band",
        "sticker_band",
        "n",
        "exp(total / n) AS multiplier",
        f"exp({expected}) AS expected_multiplier",
    )
    return with_columns(multipliers, interaction="multiplier / expected_multiplier")


def matched_sticker_sets(features: DataFrame) -> DataFrame:
    """Compute the premium by sticker count and largest matched set size, and the bonus over mixed stickers."""
    set_stats = aggregate_with_quantiles(
        features.filter("n_stickers > 0"),
        ["n_stickers", "set_size"],
        {
            "median_sticker_ratio": median("sticker_to_base_ratio"),
            "middle": median("target_c"),
        },
        n="count(*)",
    )
    baseline = "max(IF(set_size = 1, exp(middle), NULL)) OVER (PARTITION BY n_stickers)"
    return set_stats.selectExpr(
        "* EXCEPT (middle)",
        "exp(middle) AS multiplier",
        f"exp(middle) / {baseline} AS bonus",
    )


def attachment_premium(sales: DataFrame) -> DataFrame:
    """Return usage counts, the latest reference price and the sale premium for each sticker and keychain."""
    # Duplicate stickers are adjacent after sorting; flag only the first so a sale counts once per sticker.
    sticker_struct = struct(
        {
            "kind": "'sticker'",
            "attachment_id": "sticker.sticker_id",
            "name": "sticker.name",
            "ref_price": "sticker.ref_price",
            "is_first_copy": "sticker.sticker_id IS DISTINCT FROM get(ordered, place - 1).sticker_id",
        }
    )
    keychain_struct = struct(
        {
            "kind": "'keychain'",
            "attachment_id": "keychain_id",
            "name": "keychain_name",
            "ref_price": "keychain_ref_price",
            "is_first_copy": "true",
        }
    )
    stickers = let(
        "ordered",
        "sort_array(stickers)",
        f"transform(ordered, (sticker, place) -> {sticker_struct})",
    )
    attachments = sales.selectExpr(
        f"inline(concat({stickers}, array({keychain_struct})))",
        "_ingested_at",
        "target_c",
    )
    attachment_stats = aggregate_with_quantiles(
        attachments.filter("attachment_id IS NOT NULL"),
        ["kind", "attachment_id"],
        {"middle": median("IF(is_first_copy, target_c, NULL)")},
        name="min(name)",
        n_applied="count(*)",
        n_sales="count_if(is_first_copy)",
        latest_ref_price="max(IF(ref_price > 0, struct(_ingested_at, ref_price), NULL)).ref_price",
    )
    return attachment_stats.selectExpr("* EXCEPT (middle)", "exp(middle) AS multiplier")


def _premium_vs_parent(
    features: DataFrame, parent_keys: Sequence[str], child_key: str, target: str
) -> DataFrame:
    """Compute `n` and `multiplier` for each `child_key` value within a parent group, and for the parent group."""
    compute_medians = partial(
        aggregate_with_quantiles,
        features,
        quantiles={"middle": median(target)},
        n="count(*)",
    )
    jobs = [
        partial(compute_medians, keys)
        for keys in ([*parent_keys, child_key], parent_keys)
    ]
    child_stats, parent_stats = run_concurrently(features.sparkSession, jobs)
    parent_stats = broadcast_if_small(
        parent_stats.selectExpr(
            *parent_keys, "n AS parent_n", "exp(middle) AS parent_multiplier"
        )
    )
    return with_columns(child_stats, multiplier="exp(middle)").join(
        parent_stats, list(parent_keys)
    )


def paint_seed_premium(features: DataFrame, min_sales: int = 3) -> DataFrame:
    """Compute each paint seed's premium relative to all sales of the same weapon and finish."""
    seed_stats = _premium_vs_parent(features, FINISH_KEY, "paint_seed", "target_c")
    return seed_stats.filter(f"n >= {min_sales}").selectExpr(
        *FINISH_KEY,
        "paint_seed",
        "n",
        "parent_n AS n_finish",
        "multiplier",
        "parent_multiplier AS finish_multiplier",
        "multiplier / parent_multiplier AS premium",
    )


def phase_premium(features: DataFrame) -> DataFrame:
    """For market names with multiple paint indexes, compare each index's base price multiplier with the name's."""
    name_key = ["market_hash_name"]
    # Few names have multiple paint indexes, so medians are computed on a small subset of the sales.
    shared_names = aggregate(
        features, name_key, "min(paint_index) < max(paint_index) AS is_shared"
    ).filter("is_shared")
    sales = materialize(
        features.join(broadcast_if_small(shared_names), name_key, "left_semi")
    )
    return _premium_vs_parent(sales, name_key, "paint_index", "target_b").selectExpr(
        "market_hash_name",
        "paint_index",
        "n",
        "n / parent_n AS share",
        "multiplier",
        "multiplier / parent_multiplier AS premium",
    )


def weekly_appraisal_error(features: DataFrame) -> DataFrame:
    """Compute market appraisal error against sale prices per weapon type and week, with a rolling four-week RMSE."""
    weekly_stats = aggregate_with_quantiles(
        with_columns(features, week_start=SOLD_WEEK),
        ["def_index", "week_start"],
        {"mdape": median(percentage_error("target_c", "0D"))},
        n="count(*)",
        multiplier="exp(avg(target_c))",
        squares="sum(target_c * target_c)",
    )
    window_4w = "(PARTITION BY def_index ORDER BY unix_date(week_start) RANGE BETWEEN 21 PRECEDING AND CURRENT ROW)"
    return weekly_stats.selectExpr(
        "def_index",
        "week_start",
        "n",
        "multiplier",
        "sqrt(squares / n) AS rmse_log",
        "mdape",
        f"sqrt(sum(squares) OVER {window_4w} / sum(n) OVER {window_4w}) AS rmse_4w",
    )
