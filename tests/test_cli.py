"""End-to-end CLI tests, from input files to output tables."""

import inspect
import json

import pytest

from salelens import cli
from salelens.schemas import SALES
from salelens.sources.table import read_latest_snapshot
from tests.comparison import assert_same_rows, run_sql
from tests.samples import (
    ABSENT,
    MARKET_HASH_NAME,
    utc_timestamp,
    create_df,
    record,
    make_response,
    make_sale_version,
)


def write_responses(path, *responses) -> str:
    path.write_text(
        "\n".join(
            json.dumps(row, default=lambda timestamp: timestamp.isoformat())
            for row in responses
        )
    )
    return str(path)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_required_parameter_has_an_option(command):
    parameters = inspect.signature(cli.COMMANDS[command]).parameters.values()
    assert {
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    } <= cli.OPTIONS.keys()


def test_pipeline_builds_features_from_yaml_and_json_files(spark, tmp_path, warehouse):
    (tmp_path / "config").mkdir()
    (tmp_path / "config/batch_0_skins.yaml").write_text(
        f"skins:\n- market_hash_name: {MARKET_HASH_NAME}\n  paint_index: 44\n"
    )
    responses_path = write_responses(
        tmp_path / "landed.jsonl",
        make_response(1, [record(), record({"id": "s2", "price": 4000})]),
    )
    run_args = ["--watchlist", str(tmp_path / "config"), "--run-dates", "2026-07-01"]
    warehouse_args = ["--warehouse", warehouse.root]

    assert cli.main(["plan-requests", *run_args, "--reports", str(tmp_path)]) == 0
    assert (
        read_latest_snapshot(spark, f"{tmp_path}/fetch_plan")
        .first()
        .request_path.endswith("/sales?paint_index=44")
    )
    assert (
        cli.main(
            ["daily-ingest", *run_args, "--responses", responses_path, *warehouse_args]
        )
        == 0
    )
    assert cli.main(["build-features", "--threshold", "3", *warehouse_args]) == 0
    assert [row.id for row in warehouse.features.read().collect()] == ["s1"]


@pytest.mark.parametrize(("changes", "status"), [({}, 0), ({"item.rarity": ABSENT}, 1)])
def test_check_drift_exits_nonzero_on_schema_drift(
    spark, tmp_path, capsys, changes, status
):
    responses_path = write_responses(
        tmp_path / "landed.jsonl", make_response(1, [record(changes)])
    )
    assert (
        cli.main(
            ["check-drift", "--responses", responses_path, "--reports", str(tmp_path)]
        )
        == status
    )
    assert ("item.rarity missing" in capsys.readouterr().err) == bool(status)
    assert read_latest_snapshot(spark, f"{tmp_path}/schema_drift").count() == status


def test_named_query_writes_result(spark, small_dir, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "--name",
                "apex_counts",
                "--data",
                small_dir,
                "--reports",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert_same_rows(
        read_latest_snapshot(spark, f"{tmp_path}/apex_counts"),
        run_sql("apex_counts", small_dir),
    )


def test_stream_respects_files_per_batch(spark, tmp_path, warehouse):
    for sale_id in ("a", "b", "c"):
        create_df(spark, [make_sale_version(sale_id)], SALES).write.mode(
            "append"
        ).parquet(str(tmp_path / "landing"))
    path_args = ["--landing", str(tmp_path / "landing"), "--warehouse", warehouse.root]
    assert (
        cli.main(
            [
                "stream-daily-premium",
                *path_args,
                "--files-per-batch",
                "2",
                "--show",
                "0",
            ]
        )
        == 0
    )
    snapshots_df = spark.read.parquet(warehouse.path("daily_premium/sums"))
    assert sorted((row.load, row.n) for row in snapshots_df.collect()) == [
        (0, 2),
        (1, 3),
    ]


def test_report_filters_by_month(spark, tmp_path, warehouse):
    warehouse.sales.append(
        create_df(
            spark,
            [
                make_sale_version(str(n), sold_at=utc_timestamp(f"2026-0{n}-01"))
                for n in range(1, 5)
            ],
            SALES,
        )
    )
    path_args = ["--sales", warehouse.sales.path, "--reports", str(tmp_path)]
    assert (
        cli.main(
            [
                "sql",
                *path_args,
                "--months",
                "202602",
                "202603",
                "--text",
                "SELECT id FROM sales",
            ]
        )
        == 0
    )
    assert sorted(read_latest_snapshot(spark, f"{tmp_path}/sql_result").collect()) == [
        ("2",),
        ("3",),
    ]
