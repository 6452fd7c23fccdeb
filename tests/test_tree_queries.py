"""The named tree queries on real-sized data: their shapes, and the accuracy that they must reach."""

from functools import partial

import numpy as np
import pytest

from salelens.concurrency import run_concurrently
from salelens.models.tree_inputs import TREE_INPUTS
from salelens.plans import training
from salelens.schemas import SALE_KEY, TARGETS
from tests.comparison import run_sql
from tests.samples import utc_timestamp, make_sale_version, write_data_folder

BOOSTING_ROUNDS = 10
QUERIES = [
    training.weekly_retrain,
    training.score_sales_with_trees,
    training.explain_premium,
    training.model_comparison,
    training.select_model_inputs,
    training.tune_trees,
    training.pattern_tier_lift,
    training.boosted_trees,
    training.learning_curve,
    training.feature_importance,
    training.score_listings_with_trees,
]


def rmse(errors) -> float:
    return np.sqrt(np.mean(np.square(errors)))


@pytest.fixture(scope="module")
def results(spark, medium_dir) -> dict:
    """All queries run side by side, since each mostly waits for small jobs."""

    def run(query):
        return (
            query.__name__,
            query(spark, medium_dir, max_rounds=BOOSTING_ROUNDS).toArrow().to_pandas(),
        )

    return dict(run_concurrently(spark, [partial(run, query) for query in QUERIES]))


@pytest.fixture(scope="module")
def sales(medium_dir):
    """The feature rows with their `role`: fit, validation or test."""
    features, roles = (
        run_sql(name, medium_dir).to_pandas()
        for name in ("build_features", "validation_split")
    )
    return features.merge(roles[[*SALE_KEY, "role"]], how="left").fillna(
        {"role": "test"}
    )


def mean_baseline_rmse(sales, target: str, *roles: str) -> float:
    return rmse(
        sales[sales["role"].isin(roles)][target]
        - sales[sales["role"] == "fit"][target].mean()
    )


@pytest.mark.parametrize("target", TARGETS)
def test_trees_beat_the_mean_on_later_sales_by_a_tenth(results, sales, target):
    own = results["boosted_trees"].query("target == @target")
    bar = 0.9 * mean_baseline_rmse(sales, target, "test")
    assert len(own) == (sales["role"] == "test").sum()
    assert rmse(own["actual"] - own["prediction"]) < bar
    assert (
        results["model_comparison"].set_index("model")["rmse_log"][
            target.replace("target", "model")
        ]
        < bar
    )


def test_the_comparison_has_the_candidates_and_the_finalists(results):
    errors = results["model_comparison"].set_index("model")["rmse_log"]
    assert set(errors.index) == {
        "ridge",
        "additive",
        "model_a",
        "model_b",
        "model_c",
        "trivial",
    }
    assert errors["model_a"] == min(errors["ridge"], errors["additive"])


@pytest.mark.parametrize("target", TARGETS)
@pytest.mark.parametrize(
    ("query", "step", "count"),
    [("learning_curve", "round", BOOSTING_ROUNDS), ("tune_trees", "trial", 3)],
)
def test_the_best_round_or_trial_is_marked_and_beats_the_mean(
    results, sales, target, query, step, count
):
    own = results[query].query("target == @target")
    sizes = sales["role"].value_counts()
    assert list(own[step]) == list(range(1, count + 1))
    assert set(zip(own["n_fit"], own["n_validation"])) == {
        (sizes["fit"], sizes["validation"])
    }
    assert list(own.index[own["is_best"]]) == [own["validation_rmse"].idxmin()]
    assert own["validation_rmse"].min() < mean_baseline_rmse(
        sales, target, "validation"
    )


def test_the_fit_error_falls_with_every_round(results):
    assert (
        results["learning_curve"]
        .groupby("target")["fit_rmse"]
        .is_monotonic_decreasing.all()
    )


def test_importances_find_the_planted_signal(results):
    ranked = results["feature_importance"].set_index("feature")
    assert set(ranked.index) == set(TREE_INPUTS) and ranked[
        "importance"
    ].sum() == pytest.approx(100)
    assert (
        ranked["rank"]["sticker_to_base_ratio"]
        < ranked["rank"][["is_stattrak", "is_souvenir"]].min()
    )


def test_both_weekly_challengers_beat_the_appraisal(results):
    first, second = results["weekly_retrain"].sort_values("run").itertuples()
    assert (
        first.challenger_rmse < first.baseline_rmse
        and second.challenger_rmse < second.baseline_rmse
    )
    assert first.promoted and second.promoted == (
        second.challenger_rmse < second.champion_rmse
    )


def test_the_stored_champion_scores_every_sale_as_it_did_before_it_was_saved(
    results, sales
):
    scored = results["score_sales_with_trees"]
    last = results["weekly_retrain"].sort_values("run").iloc[-1]
    errors = (scored["actual"] - scored["prediction"]).groupby(scored["side"]).agg(rmse)
    assert len(scored) == len(sales) and set(scored["champion_run"]) == {
        last["champion_run"]
    }
    assert errors["test"] == pytest.approx(
        min(last["challenger_rmse"], last["champion_rmse"])
    )
    assert errors["train"] < 0.9 * mean_baseline_rmse(
        sales, "target_c", "fit", "validation"
    )
    assert np.allclose(
        scored["fair_price"],
        np.exp(scored["prediction"]) * scored["ref_predicted_price"],
    )


def test_the_parts_of_a_premium_add_up(results, sales):
    parts = (
        results["explain_premium"].merge(results["score_sales_with_trees"]).merge(sales)
    )
    assert len(parts) == len(sales)
    total = parts[
        ["plain_prediction", "sticker_part", "pattern_part", "keychain_part"]
    ].sum(axis=1)
    assert (total - parts["prediction"]).abs().max() < 1e-9
    assert not parts.query("n_stickers == 0")["sticker_part"].any()
    assert not parts.query("keychain_ref_price == 0")["keychain_part"].any()
    assert parts.query("sticker_to_base_ratio > 1")["sticker_part"].mean() > 0.1


def test_listing_predictions_follow_the_asking_prices(results, medium_dir):
    scored = results["score_listings_with_trees"]
    assert (
        len(scored) == run_sql("score_listings", medium_dir).num_rows
        and np.isfinite(scored["prediction"]).all()
    )
    sane = scored.query("0 < price <= 10 * scm_price")
    assert sane["prediction"].corr(np.log(sane["price"] / sane["scm_price"])) >= 0.4


def test_the_trees_need_the_stickers(results, sales):
    sets = results["select_model_inputs"].set_index("input_set")
    assert (
        sets["inputs"]["all"] == ",".join(sorted(TREE_INPUTS))
        and "sticker" not in sets["inputs"]["no_stickers"]
    )
    assert sets["mean_rmse"].tolist() == pytest.approx(
        [mean_baseline_rmse(sales, "target_c", "test")] * 7
    )
    assert sets["test_rmse"]["all"] < 0.9 * min(
        sets["mean_rmse"]["all"], sets["test_rmse"]["no_stickers"]
    )
    assert list(sets.index[sets["is_best"]]) == [
        sets["validation_rmse"].sort_index().idxmin()
    ]


@pytest.mark.parametrize("target", TARGETS)
def test_tier_lift_is_reported_for_each_segment(results, sales, target):
    own = results["pattern_tier_lift"].query("target == @target").set_index("segment")
    assert (
        own["n_test"]["all"]
        == own["n_test"][["tiered", "untiered"]].sum()
        == (sales["role"] == "test").sum()
    )
    assert own["mean_rmse"]["all"] == pytest.approx(
        mean_baseline_rmse(sales, target, "test")
    )
    assert (
        max(own["rmse_with"]["all"], own["rmse_without"]["all"])
        < 0.9 * own["mean_rmse"]["all"]
    )
    assert np.allclose(own["lift"], 1 - own["rmse_with"] / own["rmse_without"])


def test_a_price_that_alternates_over_600_weapon_types_is_learned(spark, tmp_path):
    sold = [
        make_sale_version(
            str(n),
            sold_at=utc_timestamp("2026-01-01", minutes=n),
            def_index=n % 600,
            price=1000 + 2000 * (n % 2),
        )
        for n in range(3000)
    ]
    scored = training.boosted_trees(
        spark, write_data_folder(tmp_path, {"sale_versions": sold}), max_rounds=2
    )
    assert rmse(scored.selectExpr("actual - prediction").toArrow()[0]) < 1e-6
