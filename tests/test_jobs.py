"""Tests for batch job outputs, including that interruptions and reruns never lose or duplicate data."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from salelens.jobs import features, feed_checks, ingest, reports, scoring, tables
from salelens.models import saved
from salelens.models.evaluation import compare_baselines
from salelens.operators.features import build_current_features
from salelens.plans import scoring as scoring_queries
from salelens.plans.inputs import Inputs
from salelens.schemas import (
    FEATURES,
    LISTINGS,
    MODEL_INPUTS,
    RESPONSES,
    SALE_KEY,
    SALES,
    SAVED_MODELS,
    WATCHLIST_FILES,
)
from salelens.sources import readers
from salelens.sources.table import Table, publish_snapshot, read_latest_snapshot
from salelens.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, run_sql
from tests.interruptions import stopping_at
from tests.samples import (
    MARKET_HASH_NAME,
    utc_timestamp,
    create_df,
    make_listing,
    record,
    make_response,
    make_saved_model,
    make_sale_version,
)


def get_file_mtimes(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_sales_are_partitioned_by_month_and_sorted_by_key(
    spark, awkward_dir, warehouse
):
    versions_df = Inputs(spark, awkward_dir).versions
    warehouse.sales.append(versions_df.select(*reversed(versions_df.columns)))
    assert_same_rows(
        readers.read_sale_versions(spark, warehouse.sales.path), versions_df
    )
    for file in Path(warehouse.sales.path).rglob("*.parquet"):
        rows = pq.ParquetFile(file).read().to_pylist()
        keys = [tuple(row[column] for column in SALE_KEY) for row in rows]
        assert keys == sorted(keys)
        assert {f"sold_month={row['sold_at']:%Y%m}" for row in rows} == {
            file.parent.name
        }


def test_empty_and_duplicate_loads_are_no_ops(spark, warehouse):
    warehouse.sales.append(create_df(spark, [make_sale_version()], SALES), load=4)
    mtimes_before = get_file_mtimes(warehouse.sales.path)
    warehouse.sales.append(create_df(spark, [], SALES))
    warehouse.sales.append(create_df(spark, [make_sale_version()], SALES), load=4)
    ingest.ingest_responses(
        create_df(spark, [make_response(1), make_response(2, [None])], RESPONSES),
        warehouse,
    )
    assert get_file_mtimes(warehouse.sales.path) == mtimes_before


def test_failed_write_leaves_files_unchanged(spark, warehouse):
    warehouse.sales.append(create_df(spark, [make_sale_version()], SALES))
    mtimes_before = get_file_mtimes(warehouse.root)
    failing_df = warehouse.sales.read().selectExpr(
        "* EXCEPT (price)", "int(raise_error('lost')) AS price"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.sales.append(failing_df)
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_empty_snapshot_supersedes_previous_snapshot(spark, tmp_path):
    publish_snapshot(spark.range(3), str(tmp_path))
    publish_snapshot(spark.range(0), str(tmp_path))
    assert read_latest_snapshot(spark, str(tmp_path)).collect() == []
    assert Table(spark, str(tmp_path), {"id": "BIGINT"}).read_load(0).count() == 3


def test_daily_ingest_handles_interruption_late_response_and_rerun(spark, warehouse):
    content = json.dumps(
        {
            "skins": [
                {"market_hash_name": MARKET_HASH_NAME, "paint_index": 44},
                {"market_hash_name": "Quiet"},
            ]
        }
    )
    watchlist_files_df = create_df(
        spark,
        [{"file_name": "batch_0_skins.yaml", "content": content}],
        WATCHLIST_FILES,
    )
    run_date = date(2026, 7, 1)
    next_run_date = date(2026, 7, 2)
    initial_responses = [
        make_response(1, [record(), record({"id": "s2"})]),
        make_response(2, [None]),
        make_response(3, [record()], market_hash_name="Unlisted"),
        make_response(4, [record()], run_date=next_run_date),
    ]
    with stopping_at("outcomes"):
        ingest.daily_ingest(
            watchlist_files_df,
            create_df(spark, initial_responses, RESPONSES),
            warehouse,
            [run_date],
        )
    assert warehouse.sales.read().count() == 2

    responses_df = create_df(
        spark,
        [*initial_responses, make_response(5, [record({"id": "late"})])],
        RESPONSES,
    )
    for _ in range(2):
        report_df = ingest.daily_ingest(
            watchlist_files_df, responses_df, warehouse, [run_date]
        )
        assert sorted(report_df.collect()) == [
            (run_date, 0, "Quiet", 0, 0, 0, 0),
            (run_date, 0, MARKET_HASH_NAME, 44, 3, 1, 3),
        ]
        assert sorted(row.id for row in warehouse.sales.read().collect()) == [
            "late",
            "s1",
            "s2",
        ]
        assert [row.response_id for row in warehouse.quarantine.read().collect()] == [2]

    report_df = ingest.daily_ingest(watchlist_files_df, responses_df, warehouse)
    assert (
        sum(row.rows_inserted for row in report_df.collect())
        == warehouse.sales.read().count()
        == 4
    )


def test_resuming_interrupted_load_requires_original_responses(spark, warehouse):
    with stopping_at("quarantine"):
        ingest.quarantine_responses(
            create_df(spark, [make_response(1, [None])], RESPONSES), warehouse
        )
    with pytest.raises(RuntimeError, match="its own input"):
        ingest.quarantine_responses(
            create_df(spark, [make_response(2)], RESPONSES), warehouse
        )


def test_upsert_is_idempotent_and_order_independent(spark, awkward_dir, warehouse):
    inputs = Inputs(spark, awkward_dir)
    expected = run_sql("incremental_upsert", awkward_dir)
    ingest.ingest_responses(
        inputs.responses.filter("run_date > DATE '2026-07-10'"), warehouse
    )
    warehouse.sales.append(inputs.versions)
    ingest.ingest_responses(inputs.responses, warehouse)
    merged_df = ingest.upsert_sales(inputs.responses, warehouse, expected.column_names)
    assert_same_rows(merged_df.filter("action = 'kept'").drop("action"), expected)


def test_quarantine_writes_json_without_duplicate_responses(spark, warehouse):
    for response_ids in ([1], [1, 2]):
        ingest.quarantine_responses(
            create_df(spark, [make_response(n, [17]) for n in response_ids], RESPONSES),
            warehouse,
        )
    files = Path(warehouse.quarantine.path).rglob("*.json")
    rows = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert sorted((row["response_id"], row["error"], row["raw"]) for row in rows) == [
        (1, "$:type", "17"),
        (2, "$:type", "17"),
    ]
    assert all(row["quarantined_at"] for row in rows)


def test_archive_lookup_by_slug_returns_each_record_once(spark, warehouse):
    raw_records = [record({"unknown": {"kept": [1.5, None]}}), None, "text", {}]
    names = ['A/B "É" 100%', 'a/b "é" 100%', "Other"]
    responses_df = create_df(
        spark,
        [
            make_response(n, raw_records, market_hash_name=name)
            for n, name in enumerate(names)
        ],
        RESPONSES,
    )
    for _ in range(2):
        feed_checks.archive_responses(responses_df, warehouse)
    archived_rows = (
        feed_checks.read_archive(warehouse, 'a/b_"é"_100%')
        .orderBy("response_id", "pos")
        .collect()
    )
    assert [
        (row.response_id, row.pos, json.loads(row.record)) for row in archived_rows
    ] == [(n, pos, value) for n in (0, 1) for pos, value in enumerate(raw_records)]


def test_compaction_keeps_latest_versions_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    first_warehouse, second_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("once", "twice")
    )
    tables.compact_sales(Inputs(spark, awkward_dir).versions, first_warehouse)
    compacted_df = readers.read_sale_versions(spark, first_warehouse.sales.path)
    assert_same_rows(compacted_df, run_sql("sales_latest", awkward_dir))
    for partition_dir in Path(first_warehouse.sales.path).rglob("sold_month=*"):
        key_tables = [
            pq.ParquetFile(file).read(list(SALE_KEY))
            for file in sorted(partition_dir.glob("*.parquet"))
        ]
        keys = [
            tuple(row[column] for column in SALE_KEY)
            for key_table in key_tables
            for row in key_table.to_pylist()
        ]
        assert keys == sorted(keys)
    assert all(
        row.rows_before == row.rows_after
        for row in tables.compact_sales(compacted_df, second_warehouse).collect()
    )
    with pytest.raises(FileExistsError):
        tables.compact_sales(compacted_df, first_warehouse)


def test_repeated_backfill_adds_late_rows_without_duplicating_existing_rows(
    spark, warehouse
):
    first_batch = [
        make_sale_version("a"),
        make_sale_version("a"),
        make_sale_version("april", _snapshot_date=date(2026, 4, 1)),
    ]
    second_batch = [
        make_sale_version("a"),
        make_sale_version("a"),
        make_sale_version("late"),
    ]
    for batch, n_rows, n_loads in (
        (first_batch, 3, 2),
        (second_batch, 4, 3),
        (second_batch, 4, 3),
    ):
        (month_summary,) = tables.backfill_sales(
            create_df(spark, batch, SALES), warehouse
        ).collect()
        assert (month_summary.n_rows, month_summary.n_loads) == (n_rows, n_loads)
    assert sorted(row.id for row in warehouse.sales.read().collect()) == [
        "a",
        "a",
        "april",
        "late",
    ]


def test_feature_refresh_includes_all_sales_after_two_compactions(
    spark, warehouse, tmp_path
):
    def compact_and_swap(name: str) -> None:
        compacted_warehouse = Warehouse(spark, str(tmp_path / name))
        tables.compact_sales(
            readers.read_sale_versions(spark, warehouse.sales.path), compacted_warehouse
        )
        Path(warehouse.sales.path).rename(tmp_path / name / "replaced")
        Path(compacted_warehouse.sales.path).rename(warehouse.sales.path)

    warehouse.sales.append(create_df(spark, [make_sale_version("a")], SALES))
    compact_and_swap("first")
    features.write_features(warehouse)
    ingest.ingest_responses(
        create_df(spark, [make_response(1, [record({"id": "b"})])], RESPONSES),
        warehouse,
    )
    compact_and_swap("second")
    changes_df = features.refresh_features(
        create_df(spark, [make_response(2, [record({"id": "c"})])], RESPONSES),
        warehouse,
    )
    assert sorted((row.id, row.action) for row in changes_df.collect()) == [
        ("b", "insert"),
        ("c", "insert"),
    ]
    assert sorted(row.id for row in warehouse.features.read().collect()) == [
        "a",
        "b",
        "c",
    ]


def test_month_filter_uses_latest_version_of_each_sale(spark, warehouse):
    correction_fields = {"_ingested_at": utc_timestamp("2026-06-01")}
    sale_versions = [
        make_sale_version("out"),
        make_sale_version(
            "out", sold_at=utc_timestamp("2026-02-28T23:59:59"), **correction_fields
        ),
    ]
    sale_versions += [
        make_sale_version("in", sold_at=utc_timestamp("2026-04-01")),
        make_sale_version(
            "in", sold_at=utc_timestamp("2026-03-01"), **correction_fields
        ),
    ]
    tables.compact_sales(create_df(spark, sale_versions, SALES), warehouse)
    for month_range, expected_ids in {
        (202603, 202604): ["in"],
        (None, 202602): ["out"],
        (202603, 202602): [],
    }.items():
        assert [
            row.id for row in tables.sales_in_months(warehouse, *month_range).collect()
        ] == expected_ids
    warehouse.sales.append(create_df(spark, sale_versions, SALES))
    with pytest.raises(ValueError, match="not compacted"):
        tables.sales_in_months(warehouse)


def test_quarantine_replay_recovers_valid_records_once_after_interruption(
    spark, warehouse
):
    warehouse.sales.append(
        create_df(
            spark,
            [
                make_sale_version("older"),
                make_sale_version("newer", _ingested_at=utc_timestamp("2026-08-01")),
            ],
            SALES,
        )
    )
    valid_records = [
        record({"id": sale_id, "price": 9})
        for sale_id in ("older", "newer", "new", "new")
    ]
    mixed_records = [
        *valid_records,
        record({"id": "bad", "price": None}),
        record({"id": "unpriced", "reference": {}}),
    ]
    responses_df = create_df(
        spark,
        [
            make_response(1, mixed_records),
            make_response(2, [record()]),
            make_response(3, body="["),
        ],
        RESPONSES,
    )
    ingest.ingest_responses(responses_df, warehouse)
    with stopping_at("source=replay"):
        ingest.replay_quarantine(responses_df, warehouse)
    expected = [
        ("new", 2, 9, "inserted"),
        ("newer", 1, 1500, "kept"),
        ("older", 1, 9, "updated"),
    ]
    for _ in range(2):
        report_df = ingest.replay_quarantine(responses_df, warehouse).select(
            "id", "n_recovered", "price", "action"
        )
        assert sorted(report_df.collect()) == expected
    assert warehouse.quarantine.read().count() == 2


def test_append_listings_preserves_earlier_snapshots(spark, warehouse):
    tables.append_listings(
        create_df(spark, [make_listing("a", stickers=None)], LISTINGS), warehouse
    )
    mtimes_before = get_file_mtimes(warehouse.root)
    stored_df = tables.append_listings(
        create_df(spark, [make_listing("a"), make_listing("b")], LISTINGS), warehouse
    )
    assert sorted((row.listing_id, row.stickers) for row in stored_df.collect()) == [
        ("a", "[]"),
        ("a", "[]"),
        ("b", "[]"),
    ]
    assert mtimes_before.items() <= get_file_mtimes(warehouse.root).items()


def test_sql_query_returns_only_latest_versions(spark, tmp_path):
    prices = {utc_timestamp("2026-03-01"): 2, utc_timestamp("2026-03-02"): 1}
    sale_versions = [
        make_sale_version(str(n), price=price, _ingested_at=timestamp)
        for n in range(7)
        for timestamp, price in prices.items()
    ]
    (tmp_path / "query.sql").write_text(
        "SELECT price, '{braces}' AS note\nFROM sales;\n"
    )
    result = tables.query_sales(
        create_df(spark, sale_versions, SALES), sql_file=str(tmp_path / "query.sql")
    )
    assert (result.n_rows, result.preview) == (7, [(1, "{braces}")] * 5)


def test_outlier_threshold_is_configurable(spark, warehouse):
    versions_df = create_df(
        spark, [make_sale_version("low"), make_sale_version("high", price=2500)], SALES
    )
    assert features.write_features(warehouse, versions_df).count() == 2
    assert [
        row.id
        for row in features.write_features(
            warehouse, versions_df, threshold=2
        ).collect()
    ] == ["low"]


def test_feature_refresh_matches_full_rebuild_after_interruption(
    spark, awkward_dir, warehouse
):
    inputs = Inputs(spark, awkward_dir)
    warehouse.sales.append(inputs.versions)
    features.write_features(warehouse)
    with stopping_at("features/changes"):
        features.refresh_features(inputs.responses, warehouse)
    changes_df = features.refresh_features(inputs.responses, warehouse)
    assert_same_rows(changes_df, run_sql("feature_refresh", awkward_dir))
    assert features.refresh_features(inputs.responses, warehouse).collect() == []

    rebuilt_features = build_current_features(warehouse.sales.read()).toArrow()
    assert_same_rows(warehouse.features.read().select(*FEATURES), rebuilt_features)
    features.compact_features(warehouse)
    assert_same_rows(warehouse.features.read().select(*FEATURES), rebuilt_features)


@pytest.mark.parametrize(
    ("job", "n_tables"),
    [(reports.profile_targets, 5), (reports.profile_features, 7)],
    ids=["targets", "features"],
)
def test_reports_write_every_table(spark, awkward_dir, tmp_path, job, n_tables):
    job(Inputs(spark, awkward_dir).versions, str(tmp_path))
    table_dirs = list(tmp_path.iterdir())
    assert len(table_dirs) == n_tables
    for table_dir in table_dirs:
        assert_same_rows(
            read_latest_snapshot(spark, str(table_dir)),
            run_sql(table_dir.name, awkward_dir),
        )


def test_promotion_updates_model_store(spark, warehouse):
    models = [
        make_saved_model(1, "champion"),
        make_saved_model(2, "champion", intercept=0.1),
        make_saved_model(3, "challenger", intercept=0.2),
        make_saved_model(4, "challenger", intercept=0.2),
        make_saved_model(5, "champion", "target_b", 0.4),
        make_saved_model(6, "challenger", "target_b", 0.4),
    ]
    decisions_df = scoring.promote_models(
        create_df(spark, [make_sale_version()], SALES),
        create_df(spark, models, SAVED_MODELS),
        warehouse,
    )
    assert sorted(
        (row.model_id, row.champion_id, row.beats_champion, row.promoted)
        for row in decisions_df.collect()
    ) == [
        (3, 2, True, False),
        (4, 2, True, True),
        (6, 5, False, False),
    ]
    saved_models_df = readers.read_saved_models(spark, warehouse.path("saved_models"))
    stages = [row.stage for row in sorted(saved_models_df.collect())]
    assert stages == [
        "archived",
        "archived",
        "challenger",
        "champion",
        "champion",
        "challenger",
    ]


def test_saved_challenger_metrics_match_fitted_model(spark, awkward_dir):
    ranked_models = scoring_queries.ridge_challengers(spark, awkward_dir).collect()
    existing_ids = set(run_sql("model_metrics", awkward_dir)["model_id"].to_pylist())
    new_models = {
        row.target: row for row in ranked_models if row.model_id not in existing_ids
    }
    assert {target: row.stage for target, row in new_models.items()} == {
        "target_b": "challenger",
        "target_c": "challenger",
    }
    (ridge_metrics,) = compare_baselines(
        Inputs(spark, awkward_dir).split(*MODEL_INPUTS, "target_b"), ["ridge"]
    ).collect()
    assert (
        new_models["target_b"].rmse_log,
        new_models["target_b"].mdape,
    ) == pytest.approx((ridge_metrics.rmse_log, ridge_metrics.mdape))


def test_challengers_are_added_to_warehouse_model_store(spark, small_dir, warehouse):
    warehouse.saved_models.append(
        create_df(spark, [make_saved_model(7, "champion")], SAVED_MODELS)
    )
    saved_models_df = scoring.add_challengers(
        Inputs(spark, small_dir).versions, warehouse
    )
    assert {row.model_id: row.stage for row in saved_models_df.collect()} == {
        7: "champion",
        8: "challenger",
        9: "challenger",
    }


def test_multi_pass_model_scoring_matches_sql(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(saved, "MODELS_PER_PASS", 6)
    assert_same_rows(
        scoring_queries.model_metrics(spark, awkward_dir),
        run_sql("model_metrics", awkward_dir),
    )
