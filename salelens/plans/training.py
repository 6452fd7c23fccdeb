"""Model training and evaluation queries.

The tree queries use all rows, but default to fewer trials and boosting rounds than the jobs' full search.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from salelens.jobs import scoring, training
from salelens.models import (
    additive,
    backtest,
    evaluation,
    gamma,
    input_selection,
    linear,
    tuning,
)
from salelens.models.registry import DECISION_SCHEMA, ModelRegistry
from salelens.models.tree_inputs import (
    TRAINING_COLUMNS,
    TreeInputs,
    prepare_training_set,
)
from salelens.models.trees import PATIENCE, TreeSettings
from salelens.operators.frames import collect_aggregates, union_all, with_columns
from salelens.operators.splits import validation_split
from salelens.plans.inputs import Inputs, new_warehouse
from salelens.schemas import FEATURES, MODEL_INPUTS, SALE_KEY, TARGETS
from salelens.sources.scratch import new_scratch_path
from salelens.sources.table import read_latest_snapshot

TRIALS = 3
# A single fit gets enough rounds for early stopping to trigger. Queries that compare many models use fewer.
SINGLE_FIT_ROUNDS = 2 * PATIENCE
COMPARISON_ROUNDS = 20

_WEEK_MICROS = 7 * 24 * 3_600 * 1_000_000


def trivial_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test error of using the market's appraisal as the prediction."""
    return evaluation.trivial_baseline(Inputs(spark, data_dir).split("target_c").test)


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ridge baseline on the premium over the base price and return its coefficients."""
    split = Inputs(spark, data_dir).split(*MODEL_INPUTS, "target_b")
    return linear.coefficients(spark, linear.fit_ridge(split.train, "target_b"))


def additive_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the spline baseline and predict a price multiplier for each test sale."""
    split = Inputs(spark, data_dir).split(*SALE_KEY, *MODEL_INPUTS, "target_b")
    return _predict_multipliers(
        split.test, "target_b", additive.fit_additive(split.train, "target_b")
    )


def gamma_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the gamma GLM and predict a price multiplier for each test sale."""
    split = Inputs(spark, data_dir).split(*SALE_KEY, *MODEL_INPUTS, "ratio_b")
    return _predict_multipliers(
        split.test, "ratio_b", gamma.fit_gamma(split.train, "ratio_b")
    )


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test errors of the two default statistical baselines and identify the better one."""
    return evaluation.compare_baselines(
        Inputs(spark, data_dir).split(*MODEL_INPUTS, "target_b")
    )


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test errors of all three statistical baselines, including the gamma GLM."""
    split = Inputs(spark, data_dir).split(*MODEL_INPUTS, "target_b")
    return evaluation.compare_baselines(split, tuple(evaluation.BASELINES))


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly champion-challenger promotion over the full history using the linear model."""
    return backtest.weekly_backtest(
        Inputs(spark, data_dir).features(*MODEL_INPUTS, "target_c", "sold_at")
    )


def boosted_trees(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: TreeSettings = TreeSettings(),
    max_rounds: int = SINGLE_FIT_ROUNDS,
    seed: int = 0,
) -> DataFrame:
    """Fit boosted trees and predict both targets for each test sale."""
    split = Inputs(spark, data_dir).split(*TRAINING_COLUMNS)
    fits = tuning.fit_per_target(split.train, TARGETS, settings, max_rounds, seed)
    return training.tree_predictions(split.test, fits)


def learning_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: TreeSettings = TreeSettings(),
    max_rounds: int = SINGLE_FIT_ROUNDS,
    seed: int = 0,
) -> DataFrame:
    """Return each tree model's errors per boosting round and its early stopping point."""
    train_df = Inputs(spark, data_dir).split(*TRAINING_COLUMNS).train
    return tuning.learning_curves(
        spark,
        tuning.fit_per_target(train_df, TARGETS, settings, max_rounds, seed).values(),
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: TreeSettings = TreeSettings(),
    max_rounds: int = SINGLE_FIT_ROUNDS,
    seed: int = 0,
) -> DataFrame:
    """Rank the features of the base-price tree model by importance."""
    train_df = Inputs(spark, data_dir).split(*TRAINING_COLUMNS).train
    fits = tuning.fit_per_target(train_df, ["target_b"], settings, max_rounds, seed)
    return tuning.importance_report(spark, fits.get("target_b"))


def tune_trees(
    spark: SparkSession,
    data_dir: str,
    *,
    trials: int = TRIALS,
    max_rounds: int = COMPARISON_ROUNDS,
    seed: int = 0,
) -> DataFrame:
    """Run a hyperparameter search for each target's tree model and return the trial results."""
    dataset = prepare_training_set(
        validation_split(Inputs(spark, data_dir).split(*TRAINING_COLUMNS).train)
    )
    candidates = tuning.sample_hyperparameters(trials, seed)
    return tuning.trial_report(
        spark, tuning.run_trials(dataset, TARGETS, candidates, max_rounds, seed)
    )


def train_and_compare(
    spark: SparkSession,
    data_dir: str,
    *,
    trials: int = TRIALS,
    max_rounds: int = COMPARISON_ROUNDS,
    seed: int = 0,
) -> DataFrame:
    """Train all models, write the training report, and return the model comparison."""
    versions_df = Inputs(spark, data_dir).versions
    return training.train_and_compare(
        versions_df, new_scratch_path(spark, "report"), trials, max_rounds, seed
    )


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    trials: int = TRIALS,
    max_rounds: int = COMPARISON_ROUNDS,
    seed: int = 0,
) -> DataFrame:
    """Return test errors for each statistical baseline, the best baseline, both tree models and the appraisal."""
    path = new_scratch_path(spark, "report")
    comparison_df = training.train_and_compare(
        Inputs(spark, data_dir).versions, path, trials, max_rounds, seed
    )
    baselines_df = with_columns(
        read_latest_snapshot(spark, f"{path}/baselines"), target="'target_b'"
    )
    return union_all(
        df.select("model", "rmse_log", "mdape", "target")
        for df in (baselines_df, comparison_df)
    )


def select_model_inputs(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str = "target_c",
    input_sets: Mapping[str, TreeInputs] = input_selection.INPUT_SETS,
    settings: TreeSettings = TreeSettings(),
    max_rounds: int = COMPARISON_ROUNDS,
    seed: int = 0,
) -> DataFrame:
    """Run a feature ablation, comparing tree model errors with all features and with each group removed."""
    split = Inputs(spark, data_dir).split(*FEATURES)
    return input_selection.compare_input_sets(
        split, target, input_sets, settings, max_rounds, seed
    )


def pattern_tier_lift(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: TreeSettings = TreeSettings(),
    max_rounds: int = COMPARISON_ROUNDS,
    seed: int = 0,
) -> DataFrame:
    """Measure the reduction in test error from adding collectors' pattern tiers as a tree model feature."""
    inputs = Inputs(spark, data_dir)
    report_path = new_scratch_path(spark, "report")
    return training.measure_tier_lift(
        inputs.versions, inputs.tier_entries, report_path, settings, max_rounds, seed
    )


def weekly_retrain(
    spark: SparkSession,
    data_dir: str,
    *,
    trials: int = TRIALS,
    max_rounds: int = COMPARISON_ROUNDS,
    seed: int = 0,
) -> DataFrame:
    """Retrain as of one week before the latest sale, then on all sales, and return the promotion decisions."""
    return (
        _retrain_twice(Inputs(spark, data_dir), trials, max_rounds, seed)
        .history()
        .select(*DECISION_SCHEMA)
    )


def score_sales_with_trees(
    spark: SparkSession,
    data_dir: str,
    *,
    trials: int = TRIALS,
    max_rounds: int = COMPARISON_ROUNDS,
    seed: int = 0,
) -> DataFrame:
    """Predict the fair price of each usable sale with the champion model saved by `weekly_retrain`."""
    inputs = Inputs(spark, data_dir)
    registry = _retrain_twice(inputs, trials, max_rounds, seed)
    return scoring.score_sales_with_trees(
        inputs.versions, registry, new_warehouse(spark)
    )


def explain_premium(
    spark: SparkSession,
    data_dir: str,
    *,
    trials: int = TRIALS,
    max_rounds: int = COMPARISON_ROUNDS,
    seed: int = 0,
) -> DataFrame:
    """Attribute each usable sale's premium to stickers, pattern and keychain using the `weekly_retrain` champion."""
    inputs = Inputs(spark, data_dir)
    registry = _retrain_twice(inputs, trials, max_rounds, seed)
    return scoring.explain_premiums(inputs.versions, registry, new_warehouse(spark))


def score_listings_with_trees(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: TreeSettings = TreeSettings(),
    max_rounds: int = SINGLE_FIT_ROUNDS,
    seed: int = 0,
) -> DataFrame:
    """Train and save the base-price tree model, then load it to score every listing that has a reference price."""
    inputs = Inputs(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    training.train_listing_model(
        inputs.versions, model_path, settings, max_rounds, seed
    )
    return scoring.score_listings_with_trees(
        inputs.listings, inputs.versions, model_path, new_warehouse(spark)
    )


def _predict_multipliers(
    test_df: DataFrame,
    label_col: str,
    model: linear.LinearModel | additive.AdditiveModel | None,
) -> DataFrame:
    scored_df = test_df.selectExpr(
        *SALE_KEY,
        label_col,
        f"exp({model.prediction if model else 'NULL'}) AS multiplier",
    )
    return scored_df if model else scored_df.filter("false")


def _retrain_twice(
    inputs: Inputs, trials: int, max_rounds: int, seed: int
) -> ModelRegistry:
    features_df = inputs.materialized_features(*TRAINING_COLUMNS)
    registry = ModelRegistry(inputs.spark, new_scratch_path(inputs.spark, "registry"))
    (latest_sale_micros,) = collect_aggregates(
        features_df, "coalesce(max(unix_micros(sold_at)), 0)"
    )
    as_of_last_week_df = features_df.filter(
        f"unix_micros(sold_at) <= {latest_sale_micros - _WEEK_MICROS}L"
    )
    for run_number, history_df in enumerate((as_of_last_week_df, features_df), start=1):
        training.retrain(history_df, registry, trials, max_rounds, seed, run_number)
    return registry
