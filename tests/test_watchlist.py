"""Tests that compare the watchlist queries with pure Python reference implementations."""

import re
from collections import defaultdict
from datetime import date
from urllib.parse import quote

import pyarrow.parquet as pq
import pytest
import yaml

from salelens.operators import frames, watchlist
from salelens.plans import feed, steps
from salelens.plans import watchlist as queries
from salelens.schemas import WATCHLIST_FILES
from tests.comparison import collect_records, run_sql
from tests.samples import MARKET_HASH_NAME, create_df, write_data_folder


def scan(spark, files: dict[str, str]) -> list[tuple]:
    files_df = create_df(
        spark,
        [{"file_name": name, "content": content} for name, content in files.items()],
        WATCHLIST_FILES,
    )
    return sorted(map(tuple, watchlist.scan_entries(files_df).collect()))


def test_parses_mixed_yaml_styles(spark):
    content = (
        "# note\r\nskins:\r\n"
        "  - {paint_index: 3, market_hash_name: 'It''s  #1'}\r\n"
        "  - paint_index: 4\r\n"
        '  - market_hash_name: "\\u2605 A: b"  # trailing\r\n'
        "  - just text\r\n"
        "  - {market_hash_name: 12}\r\n"
    )
    assert scan(spark, {"batch_2_skins.yaml": content}) == [
        (2, 0, "It's  #1", 3),
        (2, 2, "★ A: b", 0),
    ]


def test_non_int32_paint_index_is_treated_as_wildcard(spark):
    entries = [
        {"market_hash_name": "A", "paint_index": index}
        for index in (None, True, "7", 7.0, 2**31, -5)
    ]
    assert [
        row[3]
        for row in scan(spark, {"batch_0_skins.yaml": yaml.dump({"skins": entries})})
    ] == [0, 0, 0, 0, 0, -5]


def test_skips_non_batch_and_malformed_files(spark):
    valid_content = "skins: [{market_hash_name: A}]"
    non_batch_files = dict.fromkeys(
        ["batch_01_skins.yaml", "batch_1_skins.yaml.bak", "Batch_1_skins.yaml"],
        valid_content,
    )
    # Synthetic YAML that is intentionally malformed.
    malformed_contents = [
        "skins: [",
        "",
        "- 1",
        "skins: {a: 1}",
        "skins: [2026-13-45]",
        "skins: !!python/name:os.system",
    ]
    assert (
        scan(
            spark,
            non_batch_files
            | {
                f"batch_{i}_skins.yaml": content
                for i, content in enumerate(malformed_contents)
            },
        )
        == []
    )


def test_rotation_counts_only_batch_files(spark):
    file_names = [*(f"batch_{i}_skins.yaml" for i in range(14)), "retired.yaml"]
    content = "skins: [{market_hash_name: 'b/c*~ (F N)'}]"
    files_df = create_df(
        spark,
        [{"file_name": name, "content": content} for name in file_names],
        WATCHLIST_FILES,
    )
    run_dates_df = create_df(
        spark,
        [{"run_date": date(2026, 7, day)} for day in (1, 14, 28, 31, 31)],
        {"run_date": "DATE"},
    )
    plan = sorted(watchlist.fetch_plan(files_df, run_dates_df).collect())
    assert [row.batch_id for row in plan] == [1, 0, 0, 3]
    assert plan[0].request_path == "/history/b/c%2A~%20%28F%20N%29/sales"


@pytest.fixture(scope="module")
def folder(awkward_dir, tmp_path_factory) -> str:
    """Extend the edge-case dataset with overlapping and wildcard entries for its handcrafted items in two batches."""
    data_dir = write_data_folder(
        tmp_path_factory.mktemp("watched"), {}, on_top_of=awkward_dir
    )
    table = pq.read_table(f"{data_dir}/watchlist_files.parquet")
    extra_items_by_file = {
        "batch_0_skins.yaml": [(MARKET_HASH_NAME, 45)],
        "batch_1_skins.yaml": [
            (MARKET_HASH_NAME, 44),
            (MARKET_HASH_NAME, 44),
            (MARKET_HASH_NAME, 0),
            ("Café", 44),
        ],
    }
    files = table.to_pylist()
    for file in files:
        if file["file_name"] in extra_items_by_file:
            extra_entries = [
                {"market_hash_name": name, "paint_index": index}
                for name, index in extra_items_by_file[file["file_name"]]
            ]
            file["content"] = yaml.dump(
                {
                    "skins": yaml.load(file["content"], yaml.CSafeLoader)["skins"]
                    + extra_entries
                }
            )
    pq.write_table(
        table.from_pylist(files, table.schema), f"{data_dir}/watchlist_files.parquet"
    )
    return data_dir


@pytest.fixture(scope="module")
def batches(folder) -> dict[int, set[tuple[str, int]]]:
    entries_by_batch = {}
    for file in pq.read_table(f"{folder}/watchlist_files.parquet").to_pylist():
        if match := re.fullmatch(r"batch_(\d+)_skins\.yaml", file["file_name"]):
            entries = yaml.load(file["content"], yaml.CSafeLoader)["skins"]
            valid_entries = [
                entry
                for entry in entries
                if isinstance(entry, dict) and entry.get("market_hash_name")
            ]
            entries_by_batch[int(match[1])] = {
                (entry["market_hash_name"], entry.get("paint_index") or 0)
                for entry in valid_entries
            }
    return entries_by_batch


@pytest.fixture(scope="module")
def due(folder, batches) -> list[tuple]:
    run_dates = set(
        pq.read_table(f"{folder}/sale_responses.parquet")["run_date"].to_pylist()
    )
    return sorted(
        (run_date, run_date.day % len(batches), *entry)
        for run_date in run_dates
        for entry in batches[run_date.day % len(batches)]
    )


def build_sales_history_path(market_hash_name: str, paint_index: int) -> str:
    return f"/history/{quote(market_hash_name)}/sales" + (
        f"?paint_index={paint_index}" if paint_index else ""
    )


def test_fetch_plan(spark, folder, due):
    assert sorted(queries.fetch_plan(spark, folder).collect()) == [
        (*entry, build_sales_history_path(*entry[2:])) for entry in due
    ]


def test_request_paths(spark, folder):
    request_rows = steps.request_paths(spark, folder).collect()
    assert (
        sum(row.n_requests for row in request_rows)
        == run_sql("response_status", folder).num_rows
    )
    assert all(
        row.request_path
        == build_sales_history_path(row.market_hash_name, row.paint_index)
        for row in request_rows
    )


@pytest.mark.parametrize("query", [feed.daily_ingest, steps.ingest_report])
def test_ingest_report(spark, folder, due, query):
    responses_by_request = defaultdict(list)
    for row in run_sql("reject_bad_responses", folder).to_pylist():
        responses_by_request[
            row["run_date"], row["market_hash_name"], row["paint_index"]
        ].append(row)
    expected = []
    for run_date, batch_id, *item_key in due:
        responses = responses_by_request[(run_date, *item_key)]
        n_rejected = sum(
            row["outcome"] in ("rejected", "malformed") for row in responses
        )
        expected.append(
            (
                run_date,
                batch_id,
                *item_key,
                len(responses),
                n_rejected,
                sum(row["rows_inserted"] for row in responses),
            )
        )
    assert sorted(query(spark, folder).collect()) == expected


@pytest.mark.parametrize("broadcast_limit", [frames.BROADCAST_LIMIT_BYTES, 0])
def test_watchlist_sales(spark, folder, batches, monkeypatch, broadcast_limit):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    expected = [
        (
            batch_id,
            sale["market_hash_name"],
            sale["paint_index"],
            sale["id"],
            sale["sold_at"],
            sale["price"],
        )
        for sale in run_sql("sales_latest", folder).to_pylist()
        for batch_id, entries in batches.items()
        if entries
        & {(sale["market_hash_name"], index) for index in (0, sale["paint_index"])}
    ]
    assert sorted(
        tuple(row.values())
        for row in collect_records(queries.watchlist_sales(spark, folder))
    ) == sorted(expected)


def test_watchlist_coverage(spark, folder, batches):
    watchlist_entries = set().union(*batches.values())
    sales_by_entry = {entry: [] for entry in watchlist_entries}
    for sale in run_sql("sales_latest", folder).to_pylist():
        item_key = (sale["market_hash_name"], sale["paint_index"])
        for entry in watchlist_entries & {item_key, (item_key[0], 0)} or {item_key}:
            sales_by_entry.setdefault(entry, []).append(sale)
    expected = [
        (
            *entry,
            (
                "unlisted"
                if entry not in watchlist_entries
                else "covered" if entry_sales else "no_sales"
            ),
            sum(entry in entries for entries in batches.values()),
            len(entry_sales),
            min((sale["sold_at"] for sale in entry_sales), default=None),
            max((sale["sold_at"] for sale in entry_sales), default=None),
            max((sale["_snapshot_date"] for sale in entry_sales), default=None),
        )
        for entry, entry_sales in sales_by_entry.items()
    ]
    assert sorted(
        tuple(row.values())
        for row in collect_records(queries.watchlist_coverage(spark, folder))
    ) == sorted(expected)
