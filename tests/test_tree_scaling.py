"""Tests that tree training scales to large datasets: few tasks per job, and concurrent fits bounded by memory."""

import pytest
from pyspark.ml.regression import GBTRegressor
from salelens.models import input_selection, tree_inputs
from salelens.models.tree_inputs import TRAINING_COLUMNS, prepare_training_set
from salelens.operators.splits import validation_split
from salelens.plans import training
from salelens.plans.inputs import Inputs
from tests.samples import utc_timestamp, make_sale_version, write_data_folder


@pytest.fixture(scope="module")
def sales_dir(spark, tmp_path_factory) -> str:
    """Write sales with unique weapon types, so a training set using that feature needs zero-weight row copies."""
    sale_rows = [
        make_sale_version(
            str(i),
            sold_at=utc_timestamp("2026-01-01", days=i),
            def_index=i,
            float_value=i % 9 / 10,
            price=1000 + i % 9 * 99,
        )
        | {"rarity": i % 4}
        for i in range(100)
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("sales"), {"sale_versions": sale_rows}
    )


@pytest.fixture(scope="module")
def roles(spark, sales_dir):
    return validation_split(Inputs(spark, sales_dir).split(*TRAINING_COLUMNS).train)


@pytest.mark.parametrize(
    ("n_rows", "tasks"),
    [(1, 1), (64_000, 3), (700_000, 24), (7_000_000, 24), (40_000_000, 48)],
)
def test_task_count_grows_only_when_partitions_are_full(n_rows, tasks):
    assert tree_inputs._task_count(n_rows) == tasks


def test_input_sets_share_one_training_set(spark, sales_dir, monkeypatch):
    calls = []

    def spy_prepare_training_set(roles, inputs):
        calls.append(inputs)
        return prepare_training_set(roles, inputs)

    monkeypatch.setattr(
        input_selection, "prepare_training_set", spy_prepare_training_set
    )
    assert training.select_model_inputs(spark, sales_dir, max_rounds=1).count() == len(
        input_selection.INPUT_SETS
    )
    assert len(calls) == 1


@pytest.mark.parametrize(
    "query",
    [
        training.model_comparison,
        training.train_and_compare,
        training.weekly_retrain,
        training.score_sales_with_trees,
        training.explain_premium,
        training.feature_importance,
        training.score_listings_with_trees,
    ],
)
def test_fit_limits_partition_count_for_large_training_set(
    spark, sales_dir, monkeypatch, query
):
    def abort_fit(estimator, df):
        raise InterruptedError(f"{df.rdd.getNumPartitions()} tasks")

    monkeypatch.setattr(GBTRegressor, "fit", abort_fit)
    monkeypatch.setattr(tree_inputs, "_MIN_ROWS_PER_TASK", 1)
    with pytest.raises(InterruptedError, match="^24 tasks$"):
        query(spark, sales_dir)
