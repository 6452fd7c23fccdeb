"""Price expressions relative to two references: the cross-market base price (b) and the market's predicted price (c)."""

from salelens.functions.syntax import double

# Sales above this multiple of either reference price are outliers ("apex" sales) and are excluded from training.
OUTLIER_RATIO_THRESHOLD = 10.0

PRICE_COLUMNS = ("price", "ref_base_price", "ref_predicted_price")
REFERENCE_PRICE = {"target_b": "ref_base_price", "target_c": "ref_predicted_price"}

RATIOS = {
    "ratio_b": "try_divide(price, ref_base_price)",
    "ratio_c": "try_divide(price, ref_predicted_price)",
}
LOG_TARGETS = {
    "target_b": f"ln({RATIOS['ratio_b']})",
    "target_c": f"ln({RATIOS['ratio_c']})",
}

HAS_POSITIVE_PRICES = (
    "(" + " AND ".join(f"{column} > 0" for column in PRICE_COLUMNS) + ")"
)


def within_threshold(threshold: float = OUTLIER_RATIO_THRESHOLD) -> str:
    """Check whether both price ratios are at or below the threshold."""
    return (
        "("
        + " AND ".join(f"{ratio} <= {double(threshold)}" for ratio in RATIOS.values())
        + ")"
    )


def is_valid_for_training(threshold: float = OUTLIER_RATIO_THRESHOLD) -> str:
    """Check whether a sale has positive prices and is not an outlier."""
    return f"({HAS_POSITIVE_PRICES} AND {within_threshold(threshold)})"


def usd(cents: str) -> str:
    """Convert cents to dollars without rounding."""
    return f"({cents} / 100)"
