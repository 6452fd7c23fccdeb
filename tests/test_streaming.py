"""Streaming jobs must match their batch results after a mid-batch failure, a restart and the arrival of new files."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from salelens.plans.inputs import Inputs
from salelens.schemas import RESPONSES, SALES
from salelens.streaming import responses, versions
from salelens.streaming.landing import LandingZone, replay_table
from tests.comparison import assert_same_rows, run_sql
from tests.interruptions import stopping_at
from tests.samples import utc_timestamp, create_df, make_sale_version


class OutOfOrderFileSource:
    """Shuffles a table into three landing files, each with a modification time months before the previous one's."""

    def __init__(self, spark, table_path: str, landing_dir: Path):
        self.rows = pq.read_table(table_path)
        self.order = random.Random(6).sample(
            range(self.rows.num_rows), self.rows.num_rows
        )
        self.folder = landing_dir
        self.landing = LandingZone(spark, str(landing_dir), files_per_batch=1)
        landing_dir.mkdir()

    def land(self, *parts: int) -> LandingZone:
        for part in parts:
            file = self.folder / f"{part}.parquet"
            pq.write_table(self.rows.take(self.order[part::3]), file)
            mtime = utc_timestamp("2026-07-01", days=-100 * part).timestamp()
            os.utime(file, (mtime, mtime))
        return self.landing


@pytest.fixture
def landed_responses(spark, awkward_dir, tmp_path) -> OutOfOrderFileSource:
    return OutOfOrderFileSource(
        spark, f"{awkward_dir}/sale_responses.parquet", tmp_path / "landing"
    )


@pytest.fixture
def landed_versions(spark, awkward_dir, tmp_path) -> OutOfOrderFileSource:
    return OutOfOrderFileSource(
        spark, f"{awkward_dir}/sale_versions.parquet", tmp_path / "landing"
    )


def delete_last_commit(warehouse, job_name: str) -> None:
    """Simulate a crash after the last micro-batch was written but before it was committed to the checkpoint."""
    commits_dir = Path(warehouse.path(f"checkpoints/{job_name}/commits"))
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def test_ingest_matches_batch_after_restart(awkward_dir, landed_responses, warehouse):
    with stopping_at("outcomes", load=1):
        responses.stream_ingest(landed_responses.land(0, 1), warehouse)
    report_df = responses.stream_ingest(landed_responses.land(2), warehouse)
    assert_same_rows(report_df, run_sql("incremental_ingest", awkward_dir))
    expected_sales = run_sql("flat_sales", awkward_dir).select([*SALES])
    assert_same_rows(
        warehouse.sales.read().select(*SALES), expected_sales, as_json=["blue_gem"]
    )
    expected_quarantine = run_sql("quarantined_responses", awkward_dir)
    assert_same_rows(
        warehouse.quarantine.read().select(*expected_quarantine.column_names),
        expected_quarantine,
        as_json=["raw"],
    )


def test_drift_monitor_matches_batch_after_restart(
    awkward_dir, landed_responses, warehouse
):
    responses.stream_drift(landed_responses.land(0, 1), warehouse)
    delete_last_commit(warehouse, "drift")
    drift_df = responses.stream_drift(landed_responses.land(2), warehouse)
    assert_same_rows(drift_df, run_sql("stream_drift_monitor", awkward_dir))


def test_scores_match_batch_after_restart(
    spark, awkward_dir, landed_responses, warehouse
):
    store = Inputs(spark, awkward_dir).store
    responses.stream_scores(landed_responses.land(0, 1), store, warehouse)
    delete_last_commit(warehouse, "scores")
    scores_df = responses.stream_scores(landed_responses.land(2), store, warehouse)
    assert_same_rows(scores_df, run_sql("stream_score_sales", awkward_dir))


def test_feature_table_matches_batch_after_restart(
    spark, awkward_dir, landed_versions, warehouse
):
    original_conf = spark.conf.getAll
    versions.stream_features(landed_versions.land(0, 1), warehouse, state_partitions=2)
    delete_last_commit(warehouse, "features")
    features_df = versions.stream_features(landed_versions.land(2), warehouse)
    assert_same_rows(features_df, run_sql("build_features", awkward_dir))
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("table", ["sums", "reduced"])
def test_daily_premium_matches_batch_after_restart(
    awkward_dir, landed_versions, warehouse, table
):
    with stopping_at(table, load=1):
        versions.stream_daily_premium(
            landed_versions.land(0, 1), warehouse, state_partitions=2
        )
    summary_df = versions.stream_daily_premium(landed_versions.land(2), warehouse)
    assert_same_rows(summary_df, run_sql("stream_daily_premium", awkward_dir))


def test_daily_premium_retracts_sale_using_only_state(spark, tmp_path, warehouse):
    def append_and_process(*rows):
        create_df(spark, rows, SALES).coalesce(1).write.mode("append").parquet(
            landing.path
        )
        return versions.stream_daily_premium(landing, warehouse, state_partitions=2)

    landing = LandingZone(spark, str(tmp_path / "landing"))
    append_and_process(*(make_sale_version(str(i)) for i in range(50)))
    append_and_process(
        make_sale_version("0", price=700, _ingested_at=utc_timestamp("2026-04-01"))
    )
    delete_last_commit(warehouse, "daily_premium_sums")
    # Corrupt the first batch's files so that any attempt to reread them fails.
    for file in Path(warehouse.path("daily_premium/reduced/load=0")).glob("*.parquet"):
        file.write_bytes(b"unreadable")
    summary_df = append_and_process(
        make_sale_version(
            "1", wear_name="Well-Worn", _ingested_at=utc_timestamp("2026-04-01")
        ),
        make_sale_version("0"),
    )
    assert sorted(row[1:4] for row in summary_df.collect()) == [
        ("Field-Tested", 49, 72_700),
        ("Well-Worn", 1, 1500),
    ]


def test_multi_file_table_is_replayed_in_place(spark, landed_responses):
    path = landed_responses.land(0, 1, 2).path
    assert replay_table(spark, path, RESPONSES) == LandingZone(spark, path, 1)
