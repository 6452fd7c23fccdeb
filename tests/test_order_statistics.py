"""Tests comparing exact quantiles, ranks and splits with an in-memory sort."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from salelens.operators import frames, quantiles, ranks, splits
from salelens.operators.quantiles import Quantile, aggregate_with_quantiles, median
from tests.comparison import collect_records
from tests.samples import utc_timestamp, create_df

QUANTILE_LEVELS = {
    "least": 0.0,
    "q1": 0.25,
    "middle": 0.5,
    "p999": 0.999,
    "greatest": 1.0,
}


@pytest.fixture(scope="module")
def groups() -> dict[str | None, np.ndarray]:
    rng = np.random.default_rng(1)
    return {
        "heavy tail": rng.lognormal(0, 6, 40_000) * rng.choice([-1, 1], 40_000),
        "narrow": 1 + rng.integers(0, 10_000, 5_001) * np.finfo(float).eps,
        "mostly one value": np.where(
            rng.random(6_000) < 0.7, 3.0, rng.normal(3, 1, 6_000)
        ),
        "two values": np.repeat([1.0, 2.0], 1_000),
        "constant": np.full(900, 7.0),
        "pair": np.array([1.0, 4.0]),
        "single": np.array([5.0]),
        None: rng.random(3_000),
    }


@pytest.mark.parametrize(
    ("limit", "broadcast_limit"), [(1_000_000, 2**20), (1_000, 2**20), (50, 0)]
)
def test_grouped_quantiles_are_exact_regardless_of_refinement_passes(
    spark, groups, monkeypatch, limit, broadcast_limit
):
    monkeypatch.setattr(quantiles, "MAX_VALUES", limit)
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    pairs = [
        (key, value)
        for key, values in groups.items()
        for value in [*values.tolist(), None]
    ]
    pairs.append(("no value", None))
    df = spark.createDataFrame(
        pa.table(dict(zip(("key", "x"), zip(*pairs))))
    ).checkpoint()
    quantile_specs = {name: Quantile("x", q) for name, q in QUANTILE_LEVELS.items()}
    result = {
        row.key: row
        for row in aggregate_with_quantiles(
            df, ["key"], quantile_specs, n="count(*)"
        ).collect()
    }
    assert result.pop("no value")[1:] == (1, *[None] * len(QUANTILE_LEVELS))
    for key, values in groups.items():
        assert result[key].n == len(values) + 1
        assert result[key][2:] == pytest.approx(
            np.quantile(values, [*QUANTILE_LEVELS.values()]), rel=1e-12, abs=0
        ), key
    assert result["narrow"].middle == np.median(groups["narrow"])


@pytest.mark.parametrize("limit", [1_000_000, 20])
def test_quantile_without_grouping_keys(spark, monkeypatch, limit):
    monkeypatch.setattr(quantiles, "MAX_VALUES", limit)
    result_df = aggregate_with_quantiles(
        spark.range(10_000), [], {"middle": median("id * id")}
    )
    assert result_df.collect() == [((4_999**2 + 5_000**2) / 2,)]


@pytest.mark.parametrize("position", [0, 777, 1_500, 2_999])
def test_find_timestamp_at_rank(spark, position):
    rng = np.random.default_rng(2)
    micros = np.concatenate(
        [rng.integers(-(10**15), 10**16, 1_000), 10**15 + rng.integers(0, 300, 2_000)]
    )
    df = spark.createDataFrame(pa.table({"micros": micros})).selectExpr(
        "timestamp_micros(micros) AS time"
    )
    expected = np.sort(micros)[position]
    assert ranks.find_timestamp_at_rank(df, "time", lambda n: position) == (
        expected,
        position,
        np.sum(micros < expected),
        3_000,
    )


def test_row_numbers_are_consecutive_per_group(spark):
    df = spark.range(5_000).selectExpr("id % 2 AS parity", "string(id) AS value")
    numbered_pdf = pd.DataFrame(
        collect_records(ranks.with_row_number(df, "parity", "value", "number"))
    )
    for _, group in numbered_pdf.groupby("parity"):
        assert sorted(group["number"]) == list(range(2_500))


def create_timestamp_df(spark, offset_seconds: list[int]):
    rows = [
        {"id": str(n), "time": utc_timestamp("2026-01-01", seconds=offset)}
        for n, offset in enumerate(offset_seconds)
    ]
    return create_df(spark, rows, {"id": "STRING", "time": "TIMESTAMP"})


@pytest.mark.parametrize(
    ("seconds", "fraction", "n_train"),
    [
        ([*range(1, 11)], 0.2, 8),
        ([*range(1, 7), 7, 7, 7, 7], 0.2, 6),
        ([5] * 10, 0.2, 0),
        ([*range(90)], 0.3, 62),
    ],
)
def test_temporal_split_assigns_cutoff_ties_to_test_set(
    spark, seconds, fraction, n_train
):
    split = splits.temporal_split(create_timestamp_df(spark, seconds), "time", fraction)
    assert (split.n_train, split.n_test) == (n_train, len(seconds) - n_train)
    assert sorted(int(row.id) for row in split.train.collect()) == list(range(n_train))


@pytest.mark.parametrize("fraction", [0, 1, -0.1, float("nan")])
def test_fraction_must_be_strictly_between_zero_and_one(spark, fraction):
    with pytest.raises(ValueError, match="strictly between"):
        splits.temporal_split(create_timestamp_df(spark, [1]), "time", fraction)


def test_validation_split_breaks_timestamp_ties_by_key(spark):
    split = splits.validation_split(
        create_timestamp_df(spark, [0] * 50 + [5] * 950), "time", key=["id"]
    )
    validation_ids = {
        row.id for row in split.rows.where("role = 'validation'").collect()
    }
    assert validation_ids == set(sorted(map(str, range(50, 1_000)))[-100:])
    assert (split.n_fit, split.n_validation) == (900, 100)


def test_temporal_leakage_raises_error(spark):
    split_df = create_timestamp_df(spark, [1, 2, 2, 3]).selectExpr(
        "time", "IF(id < '2', 'train', 'test') AS side"
    )
    with pytest.raises(splits.TemporalLeakError):
        splits.require_no_leak(split_df, "time")
