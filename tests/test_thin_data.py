"""Tests for training and scoring with insufficient data."""

import pytest

from salelens.plans import scoring, splits, streams, training
from tests.samples import (
    utc_timestamp,
    make_listing,
    record,
    make_response,
    make_saved_model,
    make_sale_version,
    write_data_folder,
)


@pytest.fixture(scope="module")
def thin_dir(spark, tmp_path_factory) -> str:
    """Write a dataset whose sales all share one timestamp, with challenger models but no champion."""
    tables = {
        "sale_versions": [make_sale_version(str(i)) for i in range(5)],
        "sale_responses": [make_response(1, [record()])],
        "listing_snapshots": [make_listing("a")],
        "saved_models": [
            make_saved_model(1, "challenger"),
            make_saved_model(2, "challenger"),
        ],
    }
    return write_data_folder(tmp_path_factory.mktemp("thin"), tables)


@pytest.mark.parametrize(
    "query",
    [
        splits.standardize,
        training.gamma_glm,
        training.best_model,
        training.boosted_trees,
    ],
)
def test_empty_training_split_returns_no_rows(spark, thin_dir, query):
    assert query(spark, thin_dir).collect() == []


@pytest.mark.parametrize(
    "query", [scoring.score_sales, scoring.score_listings, streams.stream_score_sales]
)
def test_scoring_without_champion_returns_no_rows(spark, thin_dir, query):
    assert query(spark, thin_dir).collect() == []


def test_promotes_latest_tied_challenger_when_no_champion_exists(spark, thin_dir):
    decisions = sorted(scoring.promotion_gate(spark, thin_dir).collect())
    assert [
        (row.champion_id, row.beats_champion, row.promoted) for row in decisions
    ] == [
        (None, True, False),
        (None, True, True),
    ]


def test_skips_first_retrain_with_less_than_one_week_of_history(spark, tmp_path):
    sale_rows = [
        make_sale_version(str(i), sold_at=utc_timestamp("2026-01-01", hours=i))
        for i in range(20)
    ]
    data_dir = write_data_folder(tmp_path, {"sale_versions": sale_rows})
    (decision,) = training.weekly_retrain(spark, data_dir, max_rounds=2).collect()
    assert (
        decision.run,
        decision.n_train,
        decision.promoted,
        decision.champion_run,
    ) == (2, 16, True, 2)


def test_first_retrain_includes_sales_up_to_exactly_one_week_before_latest(
    spark, tmp_path
):
    timestamps = [utc_timestamp("2026-01-01", hours=-i) for i in range(10)] + [
        utc_timestamp("2026-01-01", microseconds=1),
        utc_timestamp("2026-01-08"),
    ]
    data_dir = write_data_folder(
        tmp_path,
        {
            "sale_versions": [
                make_sale_version(str(ts), sold_at=ts) for ts in timestamps
            ]
        },
    )
    decisions_df = training.weekly_retrain(spark, data_dir, trials=1, max_rounds=1)
    assert sorted(
        (row.run, row.n_train + row.n_test) for row in decisions_df.collect()
    ) == [(1, 10), (2, 12)]


def test_model_with_only_constant_features_predicts_mean(spark, tmp_path):
    sale_rows = [
        make_sale_version(
            str(i), sold_at=utc_timestamp("2026-01-01", hours=i), price=1000 + 50 * i
        )
        for i in range(20)
    ]
    data_dir = write_data_folder(tmp_path, {"sale_versions": sale_rows})
    results = training.select_model_inputs(spark, data_dir, max_rounds=2).collect()
    assert [row.input_set for row in results if row.is_best] == ["all"]
    assert all(
        row.inputs == "" and row.test_rmse == pytest.approx(row.mean_rmse)
        for row in results
    )
