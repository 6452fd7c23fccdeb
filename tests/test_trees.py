"""Tests for boosted trees: held-out accuracy, early stopping, hyperparameter tuning and weekly model promotion."""

import json

import numpy as np
import pytest

from salelens.jobs import training
from salelens.models import tree_inputs, tuning
from salelens.models.tree_inputs import (
    TRAINING_COLUMNS,
    TREE_INPUTS,
    prepare_training_set,
)
from salelens.operators.features import build_current_features
from salelens.operators.splits import validation_split
from salelens.plans.inputs import Inputs
from salelens.schemas import SALES, TREE_CATEGORIES
from salelens.sources.table import read_latest_snapshot
from tests.comparison import run_sql
from tests.samples import utc_timestamp


def rmse(errors) -> float:
    return np.sqrt(np.mean(np.square(errors)))


@pytest.fixture(scope="module")
def split(spark, medium_dir):
    return Inputs(spark, medium_dir).split(*TRAINING_COLUMNS)


@pytest.fixture(scope="module")
def roles(split):
    return validation_split(split.train)


@pytest.fixture(scope="module")
def data(roles):
    return prepare_training_set(roles)


def test_encoder_preserves_numeric_features_and_assigns_each_level_a_nominal_index(
    data, roles
):
    attributes = data.rows.schema["features"].metadata["ml_attr"]["attrs"]
    cardinalities = roles.fit.selectExpr(
        *(f"count(DISTINCT {name})" for name in TREE_CATEGORIES)
    ).first()
    assert [len(attribute["vals"]) - 1 for attribute in attributes["nominal"]] == list(
        cardinalities
    )
    sale = data.encoder.with_vector(roles.fit.where("fade_pct > 0")).first()
    assert list(sale.features.toArray()[: len(attributes["numeric"])]) == [
        sale[name] for name in TREE_INPUTS[:11]
    ]


def test_too_many_category_levels_raises_instead_of_merging(roles, monkeypatch):
    monkeypatch.setattr(tree_inputs, "MAX_LEVELS", 10)
    with pytest.raises(ValueError, match="too many"):
        prepare_training_set(roles)


def test_sampled_hyperparameters_are_distinct_in_range_and_reproducible():
    samples = tuning.sample_hyperparameters(40, seed=7)
    assert len(set(samples)) == 40
    assert (
        samples
        == tuning.sample_hyperparameters(40, seed=7)
        != tuning.sample_hyperparameters(40, seed=8)
    )
    assert all(0.01 <= params.learning_rate <= 0.15 for params in samples)
    assert {params.depth for params in samples} == {4, 5, 6, 7, 8}


def test_training_report(spark, awkward_dir, tmp_path):
    versions_df = Inputs(spark, awkward_dir).versions
    metrics_by_model = {
        row.model: row
        for row in training.train_and_compare(
            versions_df, str(tmp_path), 2, 2
        ).collect()
    }
    (trivial_baseline,) = run_sql("trivial_baseline", awkward_dir).to_pylist()
    (best_baseline,) = (
        read_latest_snapshot(spark, f"{tmp_path}/baselines").where("is_best").collect()
    )
    assert metrics_by_model["trivial"][1:] == pytest.approx(
        ("target_c", "zero", *trivial_baseline.values(), None)
    )
    assert metrics_by_model["model_a"][1:] == ("target_b", *best_baseline[:4], None)
    assert (metrics_by_model["model_b"].method, metrics_by_model["model_b"].lift) == (
        "trees",
        None,
    )
    assert metrics_by_model["model_c"].lift == pytest.approx(
        1 - metrics_by_model["model_c"].rmse_log / trivial_baseline["rmse_log"]
    )

    trials = (
        read_latest_snapshot(spark, f"{tmp_path}/tree_trials").toArrow().to_pandas()
    )
    for _, target_trials in trials.groupby("target"):
        assert sorted(target_trials["trial"]) == [1, 2]
        assert list(target_trials.index[target_trials["is_best"]]) == [
            target_trials["validation_rmse"].idxmin()
        ]
    assert "min_leaf_rows" in json.loads(trials["other_settings"][0])
    assert read_latest_snapshot(spark, f"{tmp_path}/feature_importance").count() == len(
        TREE_INPUTS
    )
