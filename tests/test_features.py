"""Tests for selecting the latest sale versions and deriving features from them."""

import math

import pytest

from salelens.operators import skew, versions
from salelens.operators.features import build_current_features
from salelens.schemas import SALES
from salelens.sources.readers import read_sale_versions
from tests.awkward import BLUE_GEM_CASES
from tests.comparison import assert_same_rows, collect_records, run_sql
from tests.samples import (
    utc_timestamp,
    create_df,
    make_sticker,
    make_sale_version,
    write_data_folder,
)


@pytest.fixture(scope="module")
def log(spark, awkward_dir):
    return read_sale_versions(spark, f"{awkward_dir}/sale_versions.parquet")


@pytest.fixture(scope="module")
def features(log) -> dict[str, dict]:
    return {row["id"]: row for row in collect_records(build_current_features(log))}


def test_features_match_expected_values(spark):
    sale = make_sale_version(
        stickers=[make_sticker(1, 300), make_sticker(2, 0)],
        blue_gem='{"playside_blue": 12.5}',
        keychain_ref_price=80,
    )
    (row,) = collect_records(build_current_features(create_df(spark, [sale], SALES)))
    expected = {
        "target_b": math.log(1.5),
        "target_c": math.log(1.25),
        "float_position_in_bucket": 0.10 / 0.23,
        "n_stickers": 2,
        "total_sticker_value": 300,
        "max_sticker_value": 300,
        "sticker_to_base_ratio": 0.3,
        "fade_pct": 0.0,
        "fade_rank": 0,
        "fade_type": "none",
        "blue_gem_playside": 12.5,
        "keychain_ref_price": 80,
    }
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_outlier_filter_keeps_ratio_of_exactly_ten(features):
    assert {"exactly-ten", "over-ten-b", "over-ten-c", "no-base"} & features.keys() == {
        "exactly-ten"
    }


def test_invalid_latest_version_does_not_fall_back_to_older_version(features):
    assert "moved" not in features


def test_version_ties_are_broken_by_column_values(features):
    assert (
        features["tie-null"]["keychain_ref_price"],
        features["tie-null"]["fade_pct"],
    ) == (7, 0)
    assert features["tie-list"]["total_sticker_value"] == 905
    assert features["tie-text"]["wear_name"] == "\U0001f409"


def test_wear_position_is_not_clamped(features):
    assert features["out-of-bucket"]["float_position_in_bucket"] == pytest.approx(2.0)
    assert features["tie-text"]["float_position_in_bucket"] == 0


def test_blue_gem_scores(features):
    assert [
        features[f"gem-{n}"]["blue_gem_playside"] for n in range(len(BLUE_GEM_CASES))
    ] == [*BLUE_GEM_CASES.values()]


def test_sales_as_of_returns_point_in_time_version(log):
    as_of_df = versions.sales_as_of(
        log, "TIMESTAMP '2025-10-01T00:00:00Z'", ["id", "sold_at"]
    )
    assert collect_records(as_of_df) == [
        {"id": "moved", "sold_at": utc_timestamp("2025-09-30T23:59:59.999999")}
    ]


def test_version_history_matches_sql_with_skewed_key(
    spark, small_dir, tmp_path, monkeypatch
):
    timestamps = [
        utc_timestamp("2026-01-20", minutes=25 * (n // 2)) for n in range(4000)
    ]
    hot_key_rows = [
        make_sale_version(
            "hot", _ingested_at=timestamp, price=n % 7 // 3, ref_base_price=n // 9
        )
        for n, timestamp in enumerate(timestamps)
    ]
    data_dir = write_data_folder(
        tmp_path, {"sale_versions": hot_key_rows}, on_top_of=small_dir
    )
    skewed_df = read_sale_versions(spark, f"{data_dir}/sale_versions.parquet")
    monkeypatch.setattr(skew, "HOT_ROWS", 100)
    assert skew.split_hot_keys(skewed_df, versions.SALE_GROUPING_KEY)[1].filter(
        "id = 'hot'"
    ).count() == len(hot_key_rows)
    assert_same_rows(
        versions.version_churn(skewed_df), run_sql("version_churn", data_dir)
    )
    assert_same_rows(
        versions.month_end_totals(skewed_df), run_sql("sales_as_of", data_dir)
    )
