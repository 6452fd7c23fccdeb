"""Feature selection: compare tree models trained on different feature sets with the same data, settings and seed."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from salelens.concurrency import run_concurrently
from salelens.functions.metrics import lift, root_mean_square
from salelens.functions.syntax import double
from salelens.models.tree_inputs import (
    TreeInputs,
    constant_columns,
    prepare_training_set,
)
from salelens.models.tree_scores import PREMIUM_FEATURE_GROUPS
from salelens.models.trees import MAX_ROUNDS, TreeSettings, fit_trees, fits_at_once
from salelens.operators.frames import (
    aggregate,
    create_small_dataframe,
    collect_aggregates,
    union_all,
    with_columns,
)
from salelens.operators.pattern_tiers import NO_TIER
from salelens.operators.splits import TemporalSplit, validation_split
from salelens.schemas import TARGETS, TREE_CATEGORIES

INPUT_SETS = {
    "all": TreeInputs(),
    "no_flags": TreeInputs().without(["is_stattrak", "is_souvenir"]),
    "no_item": TreeInputs().without(["def_index", "rarity"]),
    "no_wear": TreeInputs().without(
        ["float_value", "float_position_in_bucket", "wear_name"]
    ),
    "no_stickers": TreeInputs().without(PREMIUM_FEATURE_GROUPS["sticker"]),
    "no_pattern": TreeInputs().without(PREMIUM_FEATURE_GROUPS["pattern"]),
    "no_keychain": TreeInputs().without(PREMIUM_FEATURE_GROUPS["keychain"]),
}
INPUTS_WITH_TIER = TreeInputs(categorical=(*TREE_CATEGORIES, "pattern_tier"))

_INPUT_SET_ERRORS_SCHEMA = {
    "input_set": "STRING",
    "inputs": "STRING",
    "n_test": "BIGINT",
    **dict.fromkeys(["mean_rmse", "validation_rmse", "test_rmse"], "DOUBLE"),
    "is_best": "BOOLEAN",
}
_TIER_ERRORS_SCHEMA = {
    "target": "STRING",
    "segment": "STRING",
    "n_test": "BIGINT",
    **dict.fromkeys(["mean_rmse", "rmse_without", "rmse_with", "lift"], "DOUBLE"),
}


def compare_input_sets(
    split: TemporalSplit,
    target: str = "target_c",
    input_sets: Mapping[str, TreeInputs] = INPUT_SETS,
    settings: TreeSettings = TreeSettings(),
    max_rounds: int = MAX_ROUNDS,
    seed: int = 0,
) -> DataFrame:
    """Return validation, test and mean-baseline RMSE per feature set, excluding features constant in the fit split.

    The best set has the lowest validation RMSE, with ties broken by name. The result is empty if the fit split is.
    """
    spark = split.rows.sparkSession
    train_split = validation_split(split.train)
    if not train_split.n_fit or not input_sets:
        return create_small_dataframe(spark, [], _INPUT_SET_ERRORS_SCHEMA)
    constant_cols = constant_columns(
        train_split.fit,
        sorted({name for inputs in input_sets.values() for name in inputs.names}),
    )
    baseline_rmse_expr = _mean_baseline_error(train_split.fit, target)
    filtered_sets = {
        name: inputs.without(constant_cols) for name, inputs in input_sets.items()
    }
    distinct_sets = list(dict.fromkeys(filtered_sets.values()))
    widest_training_set = prepare_training_set(
        train_split, max(distinct_sets, key=lambda inputs: len(inputs.names))
    )

    def evaluate_inputs(inputs: TreeInputs) -> tuple[int, float, float, float]:
        training_set = widest_training_set.narrowed(inputs) or prepare_training_set(
            train_split, inputs
        )
        fit = fit_trees(training_set, target, settings, max_rounds, seed)
        test_metrics = collect_aggregates(
            fit.model.predict(split.test),
            baseline_rmse_expr,
            root_mean_square(f"{target} - prediction"),
        )
        return split.n_test, test_metrics[0], fit.best_rmse, test_metrics[1]

    tasks = [partial(evaluate_inputs, inputs) for inputs in distinct_sets]
    metrics = dict(
        zip(
            distinct_sets,
            run_concurrently(spark, tasks, fits_at_once(widest_training_set)),
        )
    )
    best_name = min(
        filtered_sets, key=lambda name: (metrics[filtered_sets[name]][2], name)
    )
    records = [
        (name, ",".join(sorted(inputs.names)), *metrics[inputs], name == best_name)
        for name, inputs in filtered_sets.items()
    ]
    return create_small_dataframe(spark, records, _INPUT_SET_ERRORS_SCHEMA)


def tier_lift(
    split: TemporalSplit,
    settings: TreeSettings = TreeSettings(),
    max_rounds: int = MAX_ROUNDS,
    seed: int = 0,
) -> DataFrame:
    """Compare each target's test RMSE with and without `pattern_tier`, on all, tiered and untiered sales."""
    spark = split.rows.sparkSession
    train_split = validation_split(split.train)
    if not train_split.n_fit:
        return create_small_dataframe(spark, [], _TIER_ERRORS_SCHEMA)
    training_sets = run_concurrently(
        spark,
        [
            partial(prepare_training_set, train_split, inputs)
            for inputs in (TreeInputs(), INPUTS_WITH_TIER)
        ],
    )
    tasks = [
        partial(fit_trees, training_set, target, settings, max_rounds, seed)
        for target in TARGETS
        for training_set in training_sets
    ]
    all_fits = run_concurrently(spark, tasks, fits_at_once(training_sets[-1]))

    def evaluate_target(target: str) -> DataFrame:
        fits = [fit for fit in all_fits if fit.target == target]
        without_tier_df = (
            fits[0].model.predict(split.test).withColumnRenamed("prediction", "plain")
        )
        segment_expr = f"explode(array('all', IF(pattern_tier = '{NO_TIER}', 'untiered', 'tiered')))"
        return aggregate(
            with_columns(fits[1].model.predict(without_tier_df), segment=segment_expr),
            [f"'{target}' AS target", "segment"],
            "count(*) AS n_test",
            f"{_mean_baseline_error(train_split.fit, target)} AS mean_rmse",
            f"{root_mean_square(f'{target} - plain')} AS rmse_without",
            f"{root_mean_square(f'{target} - prediction')} AS rmse_with",
        )

    metric_dfs = run_concurrently(
        spark, [partial(evaluate_target, target) for target in TARGETS]
    )
    return with_columns(union_all(metric_dfs), lift=lift("rmse_with", "rmse_without"))


def _mean_baseline_error(fit_df: DataFrame, target: str) -> str:
    """Build the aggregate RMSE expression for a baseline that always predicts the target's mean in `fit_df`."""
    (mean,) = collect_aggregates(fit_df, f"avg({target})")
    return root_mean_square(f"{target} - {double(mean)}")
