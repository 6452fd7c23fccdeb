"""Error metrics for predictions, given as rows with `actual` and `prediction` columns in log space."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from salelens.concurrency import run_concurrently
from salelens.functions.metrics import (
    lift,
    percentage_error,
    rmse_log,
    root_mean_square,
)
from salelens.functions.syntax import name_array
from salelens.models.additive import fit_additive
from salelens.models.gamma import fit_gamma
from salelens.models.linear import fit_ridge
from salelens.operators.frames import alias_exprs, stack_expr, with_columns
from salelens.operators.quantiles import aggregate_with_quantiles, median
from salelens.operators.splits import TemporalSplit
from salelens.sources.scratch import materialize

BASELINES = {
    "ridge": partial(fit_ridge, target="target_b"),
    "additive": partial(fit_additive, target="target_b"),
    "gamma": partial(fit_gamma, ratio="exp(target_b)"),
}


def prediction_errors(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per group: `n`, `bias`, `rmse_log`, exact `mdape`, `baseline_rmse` (predicting 0) and `lift` over it."""
    errors = aggregate_with_quantiles(
        predictions,
        keys,
        {"mdape": median(percentage_error())},
        n="count(*)",
        bias="avg(prediction - actual)",
        rmse_log=rmse_log(),
        baseline_rmse=root_mean_square("actual"),
    )
    return with_columns(errors, lift=lift("rmse_log", "baseline_rmse"))


def trivial_baseline(test: DataFrame) -> DataFrame:
    """Return one row of error metrics for the market's appraisal, the baseline that every model must beat."""
    errors = prediction_errors(
        test.selectExpr("target_c AS actual", "0D AS prediction"), []
    )
    return errors.selectExpr("n AS n_test", "rmse_log", "mdape")


def compare_baselines(
    split: TemporalSplit, models: Sequence[str] = ("ridge", "additive")
) -> DataFrame:
    """Fit statistical baselines for `target_b` and return their test errors, or no rows if the training set is empty.

    The best model is selected on the test set, so its error is slightly optimistic. Ties go to the first in `models`.
    """
    fitted = run_concurrently(
        split.rows.sparkSession,
        [partial(BASELINES[name], split.train) for name in models],
    )
    prediction_exprs = {
        name: model.prediction if model else "double(NULL)"
        for name, model in zip(models, fitted)
    }
    scored = materialize(
        split.test.selectExpr(
            "'target_b' AS target", "target_b AS actual", *alias_exprs(prediction_exprs)
        )
    )
    unpivot_expr = stack_expr(
        {"model": f"'{name}'", "prediction": name} for name in models
    )
    predictions = scored.selectExpr("target", "actual", unpivot_expr)
    order_by = f"round(rmse_log, 12), array_position({name_array(models)}, model)"
    return prediction_errors(
        predictions.filter("prediction IS NOT NULL"), ["target", "model"]
    ).selectExpr(
        "model",
        "n AS n_test",
        "rmse_log",
        "mdape",
        f"row_number() OVER (PARTITION BY target ORDER BY {order_by}) = 1 AS is_best",
    )
