"""Seeded random search over tree hyperparameters (Bergstra and Bengio, 2012), and reports on the trained models.

Trials are independent, so they run concurrently as far as memory allows. They are validated on the most recent
training sales.
"""

import json
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salelens.concurrency import run_concurrently
from salelens.models.tree_inputs import TrainingSet, TreeInputs, prepare_training_set
from salelens.models.trees import (
    MAX_ROUNDS,
    TreeFit,
    TreeSettings,
    fit_trees,
    fits_at_once,
)
from salelens.operators.frames import create_small_dataframe
from salelens.operators.splits import validation_split

TRIALS = 40

# Hyperparameter search ranges (inclusive).
LEARNING_RATE_RANGE = (0.01, 0.15)
DEPTH_RANGE = (4, 8)
MIN_LEAF_ROWS_RANGE = (5, 50)
ROW_SUBSAMPLE_RANGE = (0.6, 1.0)
FEATURE_SUBSAMPLE_RANGE = (0.7, 1.0)

Trials = Mapping[str, Sequence[TreeFit]]


def sample_hyperparameters(n_trials: int, seed: int) -> list[TreeSettings]:
    """Sample distinct hyperparameters for each trial, stratifying the learning rate on a log scale."""
    if n_trials < 1:
        raise ValueError("There must be at least one trial.")
    rng = random.Random(seed)

    def log_interpolate(bounds: tuple[float, float], fraction: float) -> float:
        return bounds[0] * math.pow(bounds[1] / bounds[0], fraction)

    return [
        TreeSettings(
            learning_rate=log_interpolate(
                LEARNING_RATE_RANGE, (stratum + rng.random()) / n_trials
            ),
            depth=rng.randint(*DEPTH_RANGE),
            min_leaf_rows=round(log_interpolate(MIN_LEAF_ROWS_RANGE, rng.random())),
            row_share=round(rng.uniform(*ROW_SUBSAMPLE_RANGE), 3),
            input_share=round(rng.uniform(*FEATURE_SUBSAMPLE_RANGE), 3),
        )
        for stratum in range(n_trials)
    ]


def run_trials(
    training_set: TrainingSet | None,
    targets: Sequence[str],
    candidates: Sequence[TreeSettings],
    max_rounds: int = MAX_ROUNDS,
    seed: int = 0,
) -> Trials:
    """Fit every candidate for each target, preserving their order. Return an empty dict if `training_set` is None."""
    if training_set is None:
        return {}
    tasks = [
        partial(fit_trees, training_set, target, settings, max_rounds, seed)
        for target in targets
        for settings in candidates
    ]
    fits = run_concurrently(
        training_set.rows.sparkSession, tasks, fits_at_once(training_set)
    )
    return {target: [fit for fit in fits if fit.target == target] for target in targets}


def select_best_fits(trials: Trials) -> dict[str, TreeFit]:
    """Return each target's earliest trial with the lowest validation RMSE. Fits are seeded, so no refit is needed."""
    return {
        target: min(fits, key=lambda fit: fit.best_rmse)
        for target, fits in trials.items()
    }


def fit_per_target(
    train_df: DataFrame,
    targets: Sequence[str],
    settings: TreeSettings = TreeSettings(),
    max_rounds: int = MAX_ROUNDS,
    seed: int = 0,
    inputs: TreeInputs = TreeInputs(),
) -> dict[str, TreeFit]:
    """Fit one model per target on materialised training data. Return an empty dict if the fit split is empty."""
    training_set = prepare_training_set(validation_split(train_df), inputs)
    return select_best_fits(
        run_trials(training_set, targets, [settings], max_rounds, seed)
    )


def trial_report(spark: SparkSession, trials: Trials) -> DataFrame:
    """Return one row per target and trial, with its hyperparameters and best validation RMSE."""
    schema = {
        "target": "STRING",
        "trial": "INT",
        "learning_rate": "DOUBLE",
        "depth": "INT",
        "other_settings": "STRING",
        "best_round": "INT",
        "validation_rmse": "DOUBLE",
        "n_fit": "BIGINT",
        "n_validation": "BIGINT",
        "is_best": "BOOLEAN",
    }
    records = []
    for target, best_fit in select_best_fits(trials).items():
        for trial_number, fit in enumerate(trials[target], start=1):
            params = asdict(fit.settings)
            settings = (
                params.pop("learning_rate"),
                params.pop("depth"),
                json.dumps(params),
            )
            results = (
                fit.best_round,
                fit.best_rmse,
                fit.n_fit,
                fit.n_validation,
                fit is best_fit,
            )
            records.append((target, trial_number, *settings, *results))
    return create_small_dataframe(spark, records, schema)


def learning_curves(spark: SparkSession, fits: Iterable[TreeFit]) -> DataFrame:
    """Return each model's fit and validation RMSE per boosting round, flagging the round chosen by early stopping."""
    schema = {
        "target": "STRING",
        "round": "INT",
        "n_fit": "BIGINT",
        "n_validation": "BIGINT",
        "fit_rmse": "DOUBLE",
        "validation_rmse": "DOUBLE",
        "is_best": "BOOLEAN",
    }
    records = [
        (
            fit.target,
            round_number,
            fit.n_fit,
            fit.n_validation,
            *rmse_values,
            round_number == fit.best_round,
        )
        for fit in fits
        for round_number, rmse_values in enumerate(
            zip(fit.fit_rmse, fit.validation_rmse), start=1
        )
    ]
    return create_small_dataframe(spark, records, schema)


def importance_report(spark: SparkSession, fit: TreeFit | None) -> DataFrame:
    """Return the fitted model's features ranked by importance."""
    importances = (
        sorted(fit.model.importances().items(), key=lambda entry: (-entry[1], entry[0]))
        if fit
        else []
    )
    records = [(*entry, rank) for rank, entry in enumerate(importances, start=1)]
    return create_small_dataframe(
        spark, records, {"feature": "STRING", "importance": "DOUBLE", "rank": "INT"}
    )
