"""Jobs that train and evaluate models on a temporal train/test split of the sales."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from salelens.concurrency import run_concurrently
from salelens.functions.metrics import rmse_log, root_mean_square
from salelens.jobs.reports import publish_all
from salelens.models import input_selection, tuning
from salelens.models.evaluation import compare_baselines, prediction_errors
from salelens.models.registry import DECISION_SCHEMA, ModelRegistry, save_tree_model
from salelens.models.tree_inputs import TRAINING_COLUMNS, prepare_training_set
from salelens.models.trees import MAX_ROUNDS, TreeFit, TreeModel, TreeSettings
from salelens.operators.features import get_or_build_features
from salelens.operators.frames import (
    create_small_dataframe,
    collect_aggregates,
    union_all,
)
from salelens.operators.pattern_tiers import get_latest_pattern_tiers, with_pattern_tier
from salelens.operators.splits import (
    TemporalSplit,
    require_no_leak,
    temporal_split,
    validation_split,
)
from salelens.schemas import SALE_KEY, TARGETS
from salelens.sources.scratch import materialize, stage_to_parquet
from salelens.sources.table import publish_snapshot

# The weekly model predicts the residual of the market's own appraisal.
WEEKLY_TARGET = "target_c"
# Listings have no appraisal, only a reference price from another market.
LISTING_TARGET = "target_b"

_COMPARISON_SCHEMA = {
    "model": "STRING",
    "target": "STRING",
    "method": "STRING",
    "n_test": "BIGINT",
    "rmse_log": "DOUBLE",
    "mdape": "DOUBLE",
    "lift": "DOUBLE",
}


def tree_predictions(test_df: DataFrame, fits: Mapping[str, TreeFit]) -> DataFrame:
    """Return `actual`, `prediction` and `multiplier` (the exponentiated prediction) per fitted target and test sale."""
    scored = {target: fit.model.predict(test_df) for target, fit in fits.items()}
    scored = scored or {
        TARGETS[0]: test_df.selectExpr("*", "0D AS prediction").filter("false")
    }
    return union_all(
        df.selectExpr(
            f"'{target}' AS target",
            *SALE_KEY,
            f"{target} AS actual",
            "prediction",
            "exp(prediction) AS multiplier",
        )
        for target, df in scored.items()
    )


def train_and_compare(
    sales: DataFrame,
    report_folder: str,
    trials: int = tuning.TRIALS,
    max_rounds: int = MAX_ROUNDS,
    seed: int = 0,
) -> DataFrame:
    """Train the baselines and tuned tree models for both targets, and compare them with the unadjusted appraisal.

    The report also includes all tuning trials with the selected hyperparameters, and the feature importances of the
    base-price tree model.
    """
    spark = sales.sparkSession
    split = temporal_split(
        stage_to_parquet(get_or_build_features(sales, TRAINING_COLUMNS))
    )
    audit = require_no_leak(split.rows)
    training_set = prepare_training_set(validation_split(split.train))
    candidates = tuning.sample_hyperparameters(trials, seed)
    trial_results, baselines = run_concurrently(
        spark,
        [
            lambda: tuning.run_trials(
                training_set, TARGETS, candidates, max_rounds, seed
            ),
            lambda: materialize(compare_baselines(split)),
        ],
    )
    best_fits = tuning.select_best_fits(trial_results)
    builders = {
        "model_comparison": lambda: _build_model_comparison(
            split, baselines, best_fits
        ),
        "baselines": lambda: baselines,
        "tree_trials": lambda: tuning.trial_report(spark, trial_results),
        "feature_importance": lambda: tuning.importance_report(
            spark, best_fits.get("target_b")
        ),
        "split_audit": lambda: audit,
    }
    return publish_all(spark, report_folder, builders)["model_comparison"]


def _build_model_comparison(
    split: TemporalSplit, baselines: DataFrame, fits: Mapping[str, TreeFit]
) -> DataFrame:
    if not fits:
        return create_small_dataframe(baselines.sparkSession, [], _COMPARISON_SCHEMA)
    model_predictions = tree_predictions(split.test, fits).selectExpr(
        "replace(target, 'target', 'model') AS model",
        "target",
        "'trees' AS method",
        "actual",
        "prediction",
    )
    trivial_predictions = split.test.selectExpr(
        "'trivial' AS model",
        "'target_c' AS target",
        "'zero' AS method",
        "target_c AS actual",
        "0D AS prediction",
    )
    errors = prediction_errors(
        materialize(model_predictions.unionByName(trivial_predictions)),
        ["model", "target", "method"],
    )
    # Report lift only for the appraisal-residual model, since no other shares a target with the trivial baseline.
    metrics = errors.selectExpr(
        "model",
        "target",
        "method",
        "n AS n_test",
        "rmse_log",
        "mdape",
        "IF(model = 'model_c', lift, NULL) AS lift",
    )
    best_baseline = baselines.filter("is_best").selectExpr(
        "'model_a' AS model",
        "'target_b' AS target",
        "model AS method",
        "n_test",
        "rmse_log",
        "mdape",
    )
    return best_baseline.unionByName(metrics, allowMissingColumns=True)


def retrain(
    features: DataFrame,
    registry: ModelRegistry,
    trials: int,
    max_rounds: int,
    seed: int = 0,
    run_id: int | None = None,
) -> None:
    """Tune a challenger on materialized features, evaluate it against the champion, and record the promotion decision.

    `run_id` defaults to the registry's next run ID. Nothing is recorded if there are too few rows to fit a model.
    """
    split = temporal_split(features)
    run_id = run_id or registry.next_run()

    def train_challenger() -> TreeFit | None:
        training_set = prepare_training_set(validation_split(split.train))
        candidates = tuning.sample_hyperparameters(trials, seed + run_id)
        trial_results = tuning.run_trials(
            training_set, [WEEKLY_TARGET], candidates, max_rounds, seed
        )
        return tuning.select_best_fits(trial_results).get(WEEKLY_TARGET)

    def evaluate_model(model: TreeModel) -> tuple[float, float]:
        return tuple(
            collect_aggregates(
                model.predict(split.test),
                rmse_log(WEEKLY_TARGET),
                root_mean_square(WEEKLY_TARGET),
            )
        )

    def evaluate_champion() -> tuple[int | None, float | None]:
        champion_run, model = registry.champion() or (None, None)
        return champion_run, evaluate_model(model)[0] if model else None

    challenger, (champion_run, champion_rmse) = run_concurrently(
        registry.spark, [train_challenger, evaluate_champion]
    )
    if challenger is None:
        return
    challenger_rmse, baseline_rmse = evaluate_model(challenger.model)
    promoted = champion_rmse is None or challenger_rmse < champion_rmse
    registry.record(
        challenger,
        run=run_id,
        cutoff=split.cutoff_micros,
        n_train=split.n_train,
        n_test=split.n_test,
        baseline_rmse=baseline_rmse,
        challenger_rmse=challenger_rmse,
        champion_rmse=champion_rmse,
        promoted=promoted,
        champion_run=run_id if promoted else champion_run,
    )


def weekly_retrain(
    sales: DataFrame,
    registry: ModelRegistry,
    trials: int = tuning.TRIALS,
    max_rounds: int = MAX_ROUNDS,
    seed: int = 0,
) -> DataFrame:
    """Retrain the appraisal-residual tree model, promoting it only if it outperforms the champion.

    Returns the promotion decisions of all runs so far.
    """
    retrain(
        stage_to_parquet(get_or_build_features(sales, TRAINING_COLUMNS)),
        registry,
        trials,
        max_rounds,
        seed,
    )
    return registry.history().select(*DECISION_SCHEMA)


def train_listing_model(
    sales: DataFrame,
    model_folder: str,
    settings: TreeSettings = TreeSettings(),
    max_rounds: int = MAX_ROUNDS,
    seed: int = 0,
) -> DataFrame:
    """Train the listing-price tree model, save it as the folder's latest model, and return its learning curve."""
    train = temporal_split(
        stage_to_parquet(get_or_build_features(sales, TRAINING_COLUMNS))
    ).train
    fits = tuning.fit_per_target(
        train, [LISTING_TARGET], settings, max_rounds, seed
    ).values()
    for fit in fits:
        save_tree_model(sales.sparkSession, fit.model, model_folder)
    return tuning.learning_curves(sales.sparkSession, fits)


def select_inputs(
    sales: DataFrame,
    report_folder: str,
    target: str = WEEKLY_TARGET,
    settings: TreeSettings = TreeSettings(),
    max_rounds: int = MAX_ROUNDS,
    seed: int = 0,
) -> DataFrame:
    """Run a feature ablation on the tree model, dropping one group at a time; write and return the error metrics."""
    split = temporal_split(
        stage_to_parquet(get_or_build_features(sales, TRAINING_COLUMNS))
    )
    metrics = input_selection.compare_input_sets(
        split, target, input_selection.INPUT_SETS, settings, max_rounds, seed
    )
    return publish_snapshot(metrics, f"{report_folder}/input_sets")


def measure_tier_lift(
    sales: DataFrame,
    tier_entries: DataFrame,
    report_folder: str,
    settings: TreeSettings = TreeSettings(),
    max_rounds: int = MAX_ROUNDS,
    seed: int = 0,
) -> DataFrame:
    """Train tree models with and without the collectors' pattern tiers; write and return the test error reduction."""
    features = with_pattern_tier(
        get_or_build_features(sales, (*TRAINING_COLUMNS, "paint_seed")),
        get_latest_pattern_tiers(tier_entries),
    )
    metrics = input_selection.tier_lift(
        temporal_split(stage_to_parquet(features)), settings, max_rounds, seed
    )
    return publish_snapshot(metrics, f"{report_folder}/tier_lift")
