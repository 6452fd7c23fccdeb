"""Walk-forward backtest that measures the gain from retraining the linear model weekly over the full history.

Ridge fits and their weekly errors are computed from per-week moments alone, so the sales are scanned only once.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from salelens.functions.dates import SOLD_WEEK
from salelens.models.linear import LinearModel, rmse_from_moments, solve_ridge
from salelens.operators.frames import create_small_dataframe
from salelens.operators.moments import collect_moments
from salelens.schemas import MODEL_INPUTS

_EPOCH = date(1970, 1, 1)
_ZERO_BASELINE = LinearModel(0.0, ())
_BACKTEST_SCHEMA = {
    "week_start": "DATE",
    "n_train": "BIGINT",
    "n_test": "BIGINT",
    "baseline_rmse": "DOUBLE",
    "challenger_rmse": "DOUBLE",
    "champion_rmse": "DOUBLE",
    "promoted": "BOOLEAN",
    "champion_week": "DATE",
}


def weekly_backtest(
    features: DataFrame, target: str = "target_c", min_train: int = 100
) -> DataFrame:
    """Return one row per week, evaluating the current champion against a challenger fitted on all earlier sales."""
    records = []
    train_moments = champion = champion_week = None
    for epoch_day, week_moments in collect_moments(
        features, [*MODEL_INPUTS, target], f"unix_date({SOLD_WEEK})"
    ).items():
        week_start = _EPOCH + timedelta(days=epoch_day)
        if train_moments and train_moments.n >= min_train:
            challenger = solve_ridge(train_moments)
            challenger_rmse = rmse_from_moments(challenger, week_moments)
            champion_rmse = (
                rmse_from_moments(champion, week_moments) if champion else None
            )
            promoted = champion is None or challenger_rmse < champion_rmse
            if promoted:
                champion, champion_week = challenger, week_start
            errors = (
                rmse_from_moments(_ZERO_BASELINE, week_moments),
                challenger_rmse,
                champion_rmse,
            )
            records.append(
                (
                    week_start,
                    train_moments.n,
                    week_moments.n,
                    *errors,
                    promoted,
                    champion_week,
                )
            )
        train_moments = train_moments + week_moments if train_moments else week_moments
    return create_small_dataframe(features.sparkSession, records, _BACKTEST_SCHEMA)
