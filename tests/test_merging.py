"""Tests for merging a version log that is too large for a single task."""

import pytest

from salelens.operators import skew, versions
from salelens.schemas import SALES
from tests.samples import utc_timestamp, create_df, make_sale_version


@pytest.mark.parametrize("n_replays", [1, 300])
def test_large_merge_bounds_partition_size(spark, monkeypatch, n_replays):
    monkeypatch.setattr(versions, "_MERGED_ROWS_PER_TASK", 50)
    monkeypatch.setattr(skew, "HOT_ROWS", 100)
    existing_rows = [
        make_sale_version(str(n), price=1, _ingested_at=utc_timestamp("2026-03-02"))
        for n in range(400)
    ]
    newer_rows = [
        make_sale_version(str(n), price=2, _ingested_at=utc_timestamp("2026-03-03"))
        for n in range(200, 600)
    ]
    stale_rows = [
        make_sale_version(
            "0", price=2, _ingested_at=utc_timestamp("2026-03-01", minutes=n)
        )
        for n in range(n_replays)
    ]
    merged_df = versions.merged_sales(
        create_df(spark, existing_rows + newer_rows + stale_rows, SALES),
        "price = 1",
        ["id", "price"],
    )
    partitions = merged_df.rdd.map(tuple).glom().collect()
    expected = [(1, "kept")] * 200 + [(2, "updated")] * 200 + [(2, "inserted")] * 200
    assert sorted(row for partition in partitions for row in partition) == sorted(
        (str(n), *row) for n, row in enumerate(expected)
    )
    assert max(map(len, partitions)) <= 50
