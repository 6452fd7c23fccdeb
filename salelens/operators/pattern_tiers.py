"""Map raw paint seeds to collector pattern tiers.

A raw paint seed is not a useful model feature: it has a thousand unordered values, and each looks different on every
finish. A tier is a categorical feature a model can learn from. `with_pattern_tier` accepts any tier lookup table:
`get_latest_pattern_tiers` reads a manually maintained one, and `learn_pattern_tiers` derives one from sales.
"""

import math

from pyspark.sql import DataFrame

from salelens.functions.syntax import double
from salelens.operators.frames import aggregate, broadcast_if_small, with_columns
from salelens.operators.premiums import FINISH_KEY

NO_TIER = "none"
PATTERN_KEY = (*FINISH_KEY, "paint_seed")
TIER_INPUT_COLUMNS = (*PATTERN_KEY, "blue_gem_playside", "fade_pct", "target_c")

# Minimum scores, in percent, for tiers 1, 2 and 3.
_SCORE_TIERS = {"blue_gem": (70, 50, 30), "fade": (98, 96, 94)}

# Thresholds for assigning a tier from prices alone. They are strict because thousands of patterns are tested.
_MIN_SALES = 20
_MIN_PREMIUM = 1.03
_MIN_STANDARD_ERRORS = 5


def get_latest_pattern_tiers(entries: DataFrame) -> DataFrame:
    """Return the latest non-blank tier for each pattern or whole finish as a trimmed, lowercase `pattern_tier`."""
    normalized = with_columns(
        entries, tier=r"lower(regexp_replace(tier, r'(?U)\A\s+|\s+\z', ''))"
    ).filter("tier != ''")
    return aggregate(normalized, PATTERN_KEY, "max_by(tier, entry_id) AS pattern_tier")


def learn_pattern_tiers(sales: DataFrame) -> DataFrame:
    """Derive a `pattern_tier` for each qualifying pattern from sales labelled with their training `role`.

    High blue-gem and fade scores map to tiers 1 to 3 of that type. Any other pattern is 'sought_after' if it sells at
    a significant premium over its finish, or if its paint seed does so across all finishes. Scores are intrinsic to
    the pattern and come from all sales; only 'fit' prices are used, to avoid leaking validation or test prices.
    """
    masked_sales = with_columns(sales, premium="IF(role = 'fit', target_c, NULL)")
    pattern_stats = aggregate(
        masked_sales,
        PATTERN_KEY,
        "max(blue_gem_playside) AS blue_gem",
        "max(fade_pct) AS fade",
        "count(premium) AS n",
        "sum(premium) AS total",
    )
    finish_stats = aggregate(
        masked_sales,
        FINISH_KEY,
        "avg(premium) AS finish_mean",
        "var_pop(premium) AS finish_variance",
    )
    excess_stats = with_columns(
        pattern_stats.join(broadcast_if_small(finish_stats), list(FINISH_KEY)),
        excess="total - n * finish_mean",
        variance="n * finish_variance",
    )
    stat_columns = ("n", "excess", "variance")
    seed_totals = (
        f"sum({name}) OVER (PARTITION BY paint_seed)" for name in stat_columns
    )
    score_cases = " ".join(
        f"WHEN {score} >= {min_score} THEN '{score}_{tier}'"
        for score, thresholds in _SCORE_TIERS.items()
        for tier, min_score in enumerate(thresholds, start=1)
    )
    tier = f"CASE {score_cases} WHEN {_is_significant_premium(*stat_columns)} OR {_is_significant_premium(*seed_totals)} THEN 'sought_after' END"
    return excess_stats.selectExpr(*PATTERN_KEY, f"{tier} AS pattern_tier").filter(
        "pattern_tier IS NOT NULL"
    )


def with_pattern_tier(df: DataFrame, tiers: DataFrame) -> DataFrame:
    """Add `pattern_tier` from a lookup table with one row per pattern; a null `paint_seed` applies to a whole finish.

    A pattern-level tier takes precedence over a finish-level tier. Rows that match neither get `NO_TIER`.
    """
    pattern_tiers = tiers.filter("paint_seed IS NOT NULL").selectExpr(
        *PATTERN_KEY, "pattern_tier AS own_tier"
    )
    finish_tiers = tiers.filter("paint_seed IS NULL").selectExpr(
        *FINISH_KEY, "pattern_tier AS finish_tier"
    )
    joined = df.join(broadcast_if_small(pattern_tiers), list(PATTERN_KEY), "left").join(
        broadcast_if_small(finish_tiers), list(FINISH_KEY), "left"
    )
    return joined.selectExpr(
        *df.columns, f"coalesce(own_tier, finish_tier, '{NO_TIER}') AS pattern_tier"
    )


def _is_significant_premium(n: str, excess: str, variance: str) -> str:
    """Build a SQL predicate testing that the summed log excess of `n` sales is large and statistically significant."""
    min_excess = f"greatest({n} * {double(math.log(_MIN_PREMIUM))}, {_MIN_STANDARD_ERRORS} * sqrt({variance}))"
    return f"({n} >= {_MIN_SALES} AND {excess} >= {min_excess})"
