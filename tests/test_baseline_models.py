"""Test the linear, additive and gamma models against dense in-memory reference solutions."""

import numpy as np
import pandas as pd
import pytest

from salelens.models import additive, gamma, linear
from salelens.plans import splits, training
from salelens.schemas import MODEL_INPUTS, SALE_KEY, TREE_CATEGORIES
from tests.comparison import run_sql
from tests.samples import utc_timestamp, make_sale_version, write_data_folder

INPUTS = list(MODEL_INPUTS)


@pytest.fixture(scope="module")
def sales(awkward_dir) -> pd.DataFrame:
    return (
        run_sql("split_sales", awkward_dir)
        .to_pandas()
        .astype(dict.fromkeys(INPUTS, float))
    )


@pytest.fixture(scope="module")
def train(sales) -> pd.DataFrame:
    return sales.query("side == 'train'")


@pytest.fixture(scope="module")
def held_out(sales) -> pd.DataFrame:
    return sales.query("side == 'test'")


def fit_dense_ridge(train: pd.DataFrame, target: str):
    """Fit ridge regression in memory and return the weights and a prediction function."""
    mean = train[INPUTS].mean()
    std = train[INPUTS].std(ddof=0).where(train[INPUTS].nunique() > 1, 1.0)
    scaled = ((train[INPUTS] - mean) / std).to_numpy()
    padded_target = np.append(
        train[target] - train[target].mean(), np.zeros(len(INPUTS))
    )
    weights = np.linalg.lstsq(np.vstack([scaled, np.eye(len(INPUTS))]), padded_target)[
        0
    ]
    return (
        weights,
        lambda pdf: train[target].mean()
        + ((pdf[INPUTS] - mean) / std).to_numpy() @ weights,
    )


def b_spline_basis(x: np.ndarray, degree: int) -> np.ndarray:
    """Evaluate the B-spline basis using the Cox-de Boor recursion on integer knots from -3 to 20."""
    knots = np.arange(-3, 20 - degree)
    offset = x[:, None] - knots
    if degree == 0:
        return ((offset >= 0) & (offset < 1)).astype(float)
    lower_basis = b_spline_basis(x, degree - 1)
    return (
        offset * lower_basis[:, :-1] + (degree + 1 - offset) * lower_basis[:, 1:]
    ) / degree


def predict_dense_additive(train: pd.DataFrame, pdf: pd.DataFrame) -> np.ndarray:
    """Return predictions for `pdf` by solving the augmented least-squares problem with one-hot encoded flags."""
    combined_pdf = pd.concat([train, pdf])
    blocks = [(np.ones((len(combined_pdf), 1)), np.zeros((0, 1)))]
    for name in (name for name in INPUTS if train[name].nunique() > 1):
        x = combined_pdf[name].to_numpy()
        if name in ("n_stickers", "fade_rank"):
            blocks.append((x[:, None], np.eye(1)))
        elif name.startswith("is_"):
            blocks.append((np.column_stack([1 - x, x]), np.eye(2)))
        else:
            scaled = (
                (x - train[name].min()) / (train[name].max() - train[name].min()) * 17
            )
            clipped = scaled.clip(0, 17)
            basis = b_spline_basis(clipped, 3) - (scaled - clipped)[:, None] * np.diff(
                b_spline_basis(clipped, 2), axis=1
            )
            blocks.append((basis, np.diff(np.eye(20), 2, axis=0)))
    design = np.hstack([basis for basis, _ in blocks])
    block_ends = np.cumsum([basis.shape[1] for basis, _ in blocks])
    penalty_roots = np.vstack(
        [
            np.pad(root, ((0, 0), (end - root.shape[1], block_ends[-1] - end)))
            for (_, root), end in zip(blocks, block_ends)
        ]
    )
    augmented_design = np.vstack([design[: len(train)], np.sqrt(0.6) * penalty_roots])
    return (
        design[len(train) :]
        @ np.linalg.lstsq(
            augmented_design, np.append(train["target_b"], np.zeros(len(penalty_roots)))
        )[0]
    )


def get_log_multipliers(result, pdf: pd.DataFrame) -> np.ndarray:
    scored_pdf = result.select(*SALE_KEY, "multiplier").toArrow().to_pandas()
    assert len(scored_pdf) == len(pdf)
    return np.log(pdf.merge(scored_pdf)["multiplier"].to_numpy())


def predict(spark, model, pdf: pd.DataFrame) -> np.ndarray:
    return (
        spark.createDataFrame(pdf[INPUTS])
        .selectExpr(model.prediction)
        .toArrow()[0]
        .to_numpy()
    )


def rmse(actual, predicted) -> float:
    return np.sqrt(np.mean((actual - predicted) ** 2))


def test_ridge_coefficients(spark, awkward_dir, train):
    terms = (
        training.ridge_regression(spark, awkward_dir)
        .toArrow()
        .to_pandas()
        .set_index("term")
    )
    assert terms.loc[INPUTS, "weight"].to_numpy() == pytest.approx(
        fit_dense_ridge(train, "target_b")[0], abs=1e-10
    )
    assert terms.loc[INPUTS, "mean"].to_numpy() == pytest.approx(
        train[INPUTS].mean().to_numpy()
    )
    assert terms.loc["float_value", "std"] == pytest.approx(
        train["float_value"].std(ddof=0)
    )
    assert terms.loc["intercept", "weight"] == pytest.approx(train["target_b"].mean())


def test_additive_predictions(spark, awkward_dir, train, held_out):
    predicted = get_log_multipliers(
        training.additive_model(spark, awkward_dir), held_out
    )
    assert predicted == pytest.approx(predict_dense_additive(train, held_out), abs=1e-8)


def test_additive_splines_extrapolate_linearly(spark, train, held_out):
    model = additive.fit_additive(
        spark.createDataFrame(train[[*INPUTS, "target_b"]]), "target_b"
    )
    out_of_range_pdf = held_out.assign(
        float_value=held_out["float_value"] * 6 - 2,
        blue_gem_playside=250.0,
        fade_pct=-9.0,
    )
    assert predict(spark, model, out_of_range_pdf) == pytest.approx(
        predict_dense_additive(train, out_of_range_pdf), abs=1e-7
    )


def test_gamma_fit_minimizes_deviance(spark, awkward_dir, train, held_out):
    model = gamma.fit_gamma(
        spark.createDataFrame(train[[*INPUTS, "ratio_b"]]), "ratio_b"
    )
    residuals = train["ratio_b"].to_numpy() / np.exp(predict(spark, model, train)) - 1
    design = np.column_stack(
        [np.ones(len(train)), train[INPUTS] / (1 + train[INPUTS].std())]
    )
    assert design.T @ residuals == pytest.approx(0, abs=1e-7)
    predicted = get_log_multipliers(training.gamma_glm(spark, awkward_dir), held_out)
    assert predicted == pytest.approx(predict(spark, model, held_out), abs=1e-9)


def test_models_handle_constant_and_collinear_features(spark):
    rng = np.random.default_rng(5)
    wear = rng.random(300)
    pdf = pd.DataFrame(0.1, index=range(300), columns=INPUTS)
    pdf = pdf.assign(float_value=wear, float_position_in_bucket=3 * wear)
    pdf["target_b"] = 4 * wear + rng.standard_t(2, 300).clip(-9, 9)
    df = spark.createDataFrame(pdf)
    ridge = linear.fit_ridge(df, "target_b")
    assert [term[1:] for term in ridge.terms[2:]] == [(0.1, 1.0, 0.0)] * 9
    assert predict(spark, additive.fit_additive(df, "target_b"), pdf) == pytest.approx(
        predict_dense_additive(pdf, pdf)
    )
    fitted = predict(spark, gamma.fit_gamma(df, "exp(target_b)"), pdf)
    assert np.mean(np.exp(pdf["target_b"] - fitted)) == pytest.approx(1)


def test_baseline_comparison(spark, awkward_dir, train, held_out):
    actual = held_out["target_b"].to_numpy()
    predictions = {
        "ridge": fit_dense_ridge(train, "target_b")[1](held_out),
        "additive": predict_dense_additive(train, held_out),
    }
    best_model = min(predictions, key=lambda name: rmse(actual, predictions[name]))
    metrics_by_model = {
        row.model: row for row in training.best_model(spark, awkward_dir).collect()
    }
    assert metrics_by_model.keys() == predictions.keys()
    for name, predicted in predictions.items():
        errors = (
            rmse(actual, predicted),
            np.median(np.abs(1 - np.exp(predicted - actual))),
        )
        assert metrics_by_model[name][1:] == pytest.approx(
            (len(actual), *errors, name == best_model)
        )


def test_baseline_comparison_includes_gamma(spark, small_dir):
    metrics = training.baseline_comparison(spark, small_dir).collect()
    assert sorted(row.model for row in metrics) == ["additive", "gamma", "ridge"]
    assert [row for row in metrics if row.is_best] == [
        min(metrics, key=lambda row: row.rmse_log)
    ]


def test_backtest_matches_weekly_refit(spark, awkward_dir, sales):
    weeks = sales["sold_date"].map(lambda day: day - pd.Timedelta(days=day.weekday()))
    expected, champion, champion_week = [], None, None
    for week in sorted(set(weeks)):
        prior_sales = sales[weeks < week]
        week_sales = sales[weeks == week]
        if len(prior_sales) >= 100:
            challenger = fit_dense_ridge(prior_sales, "target_c")[1]
            actual = week_sales["target_c"]
            challenger_rmse = rmse(actual, challenger(week_sales))
            champion_rmse = champion and rmse(actual, champion(week_sales))
            promoted = champion_rmse is None or bool(challenger_rmse < champion_rmse)
            champion, champion_week = (
                (challenger, week) if promoted else (champion, champion_week)
            )
            expected.append(
                (
                    week,
                    len(prior_sales),
                    len(week_sales),
                    rmse(actual, 0),
                    challenger_rmse,
                    champion_rmse,
                    promoted,
                    champion_week,
                )
            )
    assert {row[6] for row in expected} == {True, False}
    for row, expected_row in zip(
        sorted(training.weekly_backtest(spark, awkward_dir).collect()),
        expected,
        strict=True,
    ):
        assert row[:3] + row[6:] == expected_row[:3] + expected_row[6:]
        assert np.array(row[3:6], float) == pytest.approx(
            np.array(expected_row[3:6], float), rel=1e-9, nan_ok=True
        )


def test_category_codes_are_contiguous_on_train_and_shared_by_unseen_levels(
    spark, awkward_dir, tmp_path
):
    unseen_level_sales = [
        make_sale_version(
            f"new-{n}",
            sold_at=utc_timestamp("2026-12-01"),
            wear_name=f"New {n}",
            def_index=900 + n,
        )
        for n in range(2)
    ]
    folder = write_data_folder(
        tmp_path, {"sale_versions": unseen_level_sales}, on_top_of=awkward_dir
    )
    encoded = splits.encode_categoricals(spark, folder).toArrow().to_pandas()
    assert len(encoded) == run_sql("temporal_split", folder).num_rows
    for name in TREE_CATEGORIES:
        train_codes = (
            encoded.query("side == 'train'")[[name, f"{name}_code"]]
            .drop_duplicates()
            .set_index(name)
            .iloc[:, 0]
        )
        assert sorted(train_codes) == list(range(train_codes.index.nunique()))
        assert (
            encoded[name].map(train_codes).fillna(len(train_codes))
            == encoded[f"{name}_code"]
        ).all()
