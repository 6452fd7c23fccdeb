"""Tests for profiling operators: expected values for exact results and error bounds for approximations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from salelens.operators import binning, feature_profile, pattern_tiers, price_profile
from salelens.plans import premiums, profiling, sales, scoring, splits
from salelens.schemas import PATTERN_TIERS, to_ddl
from tests.comparison import collect_records, run_sql


def test_distribution_statistics_use_population_moments(spark):
    ratios_df = spark.createDataFrame(
        pa.table({"ratio_b": [1.0, 2.0, 4.0, 20.0], "ratio_c": [0.1] * 4})
    )
    actual = {
        (row.ratio, row.scope): row
        for row in price_profile.ratio_statistics(ratios_df).collect()
    }
    varying_stats = actual["ratio_b", "all"]
    constant_stats = actual["ratio_c", "no_apex"]
    expected = (1.75, 3, 7.725769, 1.088694, -0.720653)
    assert (
        varying_stats.p25,
        varying_stats.median,
        varying_stats.std,
        varying_stats.skew,
        varying_stats.kurtosis,
    ) == pytest.approx(expected, abs=1e-6)
    assert varying_stats.use_log
    assert (
        constant_stats.n,
        constant_stats.std,
        constant_stats.skew,
        constant_stats.use_log,
    ) == (3, 0, None, False)


def test_histogram_of_constant_column(spark):
    bins = sorted(
        binning.histograms(
            spark.range(2).selectExpr("3 AS x"), ["x"], 4, "name"
        ).collect()
    )
    assert [row.n for row in bins] == [0, 0, 2, 0]
    assert (bins[0].bin_low, bins[-1].bin_high) == (2.5, 3.5)


def test_correlation_matrix_handles_large_offsets_and_constant_columns(spark):
    rng = np.random.default_rng(3)
    noise = rng.normal(size=30_000)
    table = pa.table(
        {
            "far": 1e9 + noise,
            "near": noise + rng.normal(size=30_000),
            "flat": np.full(30_000, 0.1),
        }
    )
    matrix_df = feature_profile.correlation_matrix(
        spark.createDataFrame(table).repartition(2), table.column_names
    )
    actual = {
        (row.feature_x, row.feature_y): (row.covariance, row.r)
        for row in matrix_df.collect()
    }
    expected = (
        np.cov(table["far"], table["near"])[0, 1],
        np.corrcoef(table["far"], table["near"])[0, 1],
    )
    assert (
        actual["far", "near"]
        == actual["near", "far"]
        == pytest.approx(expected, rel=1e-6)
    )
    assert actual["flat", "near"] == actual["flat", "flat"] == (0, None)


def assert_rank_error_within(
    estimate, values: pd.Series, q: float, relative_error: float, slack: int = 1
):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (q + relative_error) * len(values) + slack
    assert (values <= estimate).sum() >= (q - relative_error) * len(values) - slack


def test_approx_ratio_quantiles_within_error_bounds(spark, medium_dir):
    ratio_groups = (
        run_sql("ratios_by_scope", medium_dir)
        .to_pandas()
        .groupby(["ratio", "scope"])["value"]
    )
    estimates = profiling.approx_ratio_quantiles(spark, medium_dir).collect()
    assert len(estimates) == 20
    for row in estimates:
        values = ratio_groups.get_group((row.ratio, row.scope))
        assert row.n == len(values)
        assert_rank_error_within(row.estimate, values, row.pct / 100, 0.001)


def test_approx_item_medians_within_error_bounds(spark, awkward_dir):
    priced_pdf = (
        run_sql("derived_sales", awkward_dir)
        .to_pandas()
        .query("price > 0 and ref_predicted_price > 0")
    )
    item_month_groups = priced_pdf.groupby(
        ["market_hash_name", "paint_index", "sold_month"]
    )
    estimates = profiling.approx_item_medians(spark, awkward_dir).collect()
    assert len(estimates) == len(item_month_groups)
    for row in estimates:
        group = item_month_groups.get_group(row[:3])
        assert (row.n, row.min_price, row.max_price) == (
            len(group),
            group["price"].min(),
            group["price"].max(),
        )
        assert_rank_error_within(row.median_price, group["price"], 0.5, 0.01, slack=0)
        assert_rank_error_within(row.median_ratio, group["ratio_c"], 0.5, 0.01, slack=0)


def test_approx_cardinality_within_error_bounds(spark, medium_dir):
    versions_pdf = pd.read_parquet(f"{medium_dir}/sale_versions.parquet")
    versions_by_month = dict(
        list(
            versions_pdf.groupby(
                versions_pdf["sold_at"].dt.year * 100 + versions_pdf["sold_at"].dt.month
            )
        )
    ) | {0: versions_pdf}
    item_key = ["market_hash_name", "paint_index"]
    keys_by_metric = {
        "n_sales": [*item_key, "id"],
        "n_items": item_key,
        "n_patterns": ["def_index", "paint_index", "paint_seed"],
    }
    estimates = sales.approx_cardinality(spark, medium_dir).collect()
    assert {row.sold_month: row.n_rows for row in estimates} == {
        month: len(group) for month, group in versions_by_month.items()
    }
    for row in estimates:
        for metric, key in keys_by_metric.items():
            assert row[metric] == pytest.approx(
                len(versions_by_month[row.sold_month][key].drop_duplicates()),
                rel=0.05,
                abs=2,
            )


def test_approx_temporal_split_cutoff_within_error_bounds(spark, medium_dir):
    timestamps = run_sql("temporal_split", medium_dir).to_pandas()["sold_at"]
    (actual,) = collect_records(splits.approx_temporal_split(spark, medium_dir))
    assert (timestamps == actual["cutoff"]).any()
    assert_rank_error_within(actual["cutoff"], timestamps, 0.8, 0.001)
    train_timestamps = timestamps[timestamps < actual["cutoff"]]
    assert (actual["n"], actual["n_train"], actual["n_test"]) == (
        len(timestamps),
        len(train_timestamps),
        len(timestamps) - len(train_timestamps),
    )
    assert actual["train_last"] == train_timestamps.max()


def test_approx_model_mdape_within_error_bounds(spark, awkward_dir):
    model_month_groups = (
        run_sql("saved_predictions", awkward_dir)
        .to_pandas()
        .groupby(["model_id", "sold_month"])
    )
    estimates = scoring.approx_model_mdape(spark, awkward_dir).collect()
    assert len(estimates) == len(model_month_groups)
    for row in estimates:
        group = model_month_groups.get_group(row[:2])
        assert row.n == len(group)
        assert row.rmse_log == pytest.approx(
            np.sqrt(np.mean((group["actual"] - group["prediction"]) ** 2))
        )
        assert_rank_error_within(
            np.float32(row.mdape),
            group["percentage_error"].astype("float32"),
            0.5,
            0.005,
        )


def test_pattern_tiers_are_learned_from_scores_and_significant_premiums(spark):
    rng = np.random.default_rng(4)

    def make_sales(
        paint_index,
        paint_seed,
        n_sales=1,
        premium=0.0,
        blue_pct=0.0,
        fade_pct=0.0,
        role="fit",
    ):
        return [
            (
                role,
                7,
                paint_index,
                paint_seed,
                blue_pct,
                fade_pct,
                paint_index / 10 + rng.normal(premium, 0.1),
            )
            for _ in range(n_sales)
        ]

    baseline_sales = [
        sale
        for paint_index in range(10)
        for paint_seed in range(100)
        for sale in make_sales(paint_index, paint_seed, n_sales=5)
    ]
    scored_sales = (
        make_sales(0, 661, blue_pct=85.0)
        + make_sales(1, 661)
        + make_sales(0, 387, blue_pct=55.0, role="test")
        + make_sales(0, 412, fade_pct=96.5)
    )
    single_finish_premium_sales = make_sales(1, 555, 25, premium=0.5) + make_sales(
        2, 555, 25, premium=-0.5
    )
    cross_finish_premium_sales = [
        sale
        for paint_index in range(10)
        for sale in make_sales(paint_index, 777, n_sales=3, premium=0.3)
    ]
    insufficient_evidence_sales = make_sales(
        3, 900, n_sales=4, premium=1.0
    ) + make_sales(3, 888, n_sales=50, premium=1.0, role="validation")
    rows = (
        baseline_sales
        + scored_sales
        + single_finish_premium_sales
        + cross_finish_premium_sales
        + insufficient_evidence_sales
    )

    sales_df = spark.createDataFrame(
        pd.DataFrame(rows, columns=["role", *pattern_tiers.TIER_INPUT_COLUMNS])
    )
    tiers_df = pattern_tiers.learn_pattern_tiers(sales_df)
    tiered_rows = pattern_tiers.with_pattern_tier(
        sales_df.select(*pattern_tiers.PATTERN_KEY), tiers_df
    ).collect()
    assert len(tiered_rows) == len(rows)
    assert {row[1:] for row in tiered_rows if row.pattern_tier != "none"} == {
        (0, 661, "blue_gem_1"),
        (0, 387, "blue_gem_2"),
        (0, 412, "fade_2"),
        (1, 555, "sought_after"),
        *((paint_index, 777, "sought_after") for paint_index in range(10)),
    }


def test_latest_pattern_tier_overrides_finish_tier(spark):
    entries = [
        (1, 7, 44, 0, "old"),
        (2, 7, 44, 0, "\xa0Gem-1 "),
        (3, 7, 44, 0, " "),
        (4, 7, 44, None, "phase-2"),
    ]
    entries += [(5, 7, 44, 5, "None"), (6, 7, 45, 1, "É")]
    tiers_df = pattern_tiers.get_latest_pattern_tiers(
        spark.createDataFrame(entries, to_ddl(PATTERN_TIERS))
    )
    expected = {
        (7, 44, 0, "gem-1"),
        (7, 44, 1, "phase-2"),
        (7, 44, 5, "none"),
        (7, 45, 1, "é"),
        (7, 45, 0, "none"),
    }
    patterns_df = spark.createDataFrame(
        [row[:3] for row in expected], list(pattern_tiers.PATTERN_KEY)
    )
    assert sorted(
        pattern_tiers.with_pattern_tier(patterns_df, tiers_df).collect()
    ) == sorted(expected)


def test_pattern_tiers_predict_premium_on_test_set(spark, medium_dir):
    tiered_pdf = premiums.learned_pattern_tiers(spark, medium_dir).toArrow().to_pandas()
    targets_pdf = run_sql("log_targets", medium_dir).to_pandas()
    assert len(tiered_pdf) == len(targets_pdf)
    test_pdf = tiered_pdf.merge(targets_pdf).query("side == 'test'")
    mean_premium = test_pdf.groupby(test_pdf["pattern_tier"] != "none")[
        "target_c"
    ].mean()
    assert mean_premium[True] > mean_premium[False] + 0.2
