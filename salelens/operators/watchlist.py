"""Watchlist of items to fetch sales for, stored as numbered YAML batch files. One batch is polled per day.

A paint index of 0 is a wildcard that matches every paint index with the same market hash name.
"""

from collections.abc import Iterator

import pyarrow as pa
import yaml
from pyspark.sql import DataFrame

from salelens.functions.names import request_path
from salelens.operators.frames import (
    aggregate,
    alias_exprs,
    broadcast_if_small,
    with_columns,
)
from salelens.schemas import ITEM_KEY

_BATCH_FILE_PATTERN = r"\Abatch_(0|[1-9][0-9]*)_skins\.yaml\z"


def batch_files(files: DataFrame) -> DataFrame:
    """Return (batch_id, content) for each file whose name matches the batch file pattern."""
    return files.filter(f"file_name RLIKE r'{_BATCH_FILE_PATTERN}'").selectExpr(
        f"try_cast(regexp_extract(file_name, r'{_BATCH_FILE_PATTERN}') AS INT) AS batch_id",
        "content",
    )


def scan_entries(files: DataFrame) -> DataFrame:
    """Parse batch files into one row per named entry, with its batch ID and position. Malformed files are skipped."""
    schema = pa.schema(
        {
            "batch_id": pa.int32(),
            "pos": pa.int32(),
            "market_hash_name": pa.string(),
            "paint_index": pa.int32(),
        }
    )

    def parse_entries(content: str) -> list:
        try:
            document = yaml.load(content, getattr(yaml, "CSafeLoader", yaml.SafeLoader))
        except (yaml.YAMLError, ValueError, LookupError, AttributeError):
            # PyYAML propagates scalar conversion errors without wrapping them in YAMLError.
            return []
        entries = document.get("skins") if isinstance(document, dict) else None
        return entries if isinstance(entries, list) else []

    def get_paint_index(entry: dict) -> int:
        index = entry.get("paint_index")
        return index if type(index) is int and -(2**31) <= index < 2**31 else 0

    def parse_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            for file in record_batch.to_pylist():
                rows = [
                    dict(
                        zip(
                            schema.names,
                            (
                                file["batch_id"],
                                pos,
                                entry["market_hash_name"],
                                get_paint_index(entry),
                            ),
                        )
                    )
                    for pos, entry in enumerate(parse_entries(file["content"]))
                    if isinstance(entry, dict)
                    and isinstance(entry.get("market_hash_name"), str)
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return batch_files(files).mapInArrow(
        parse_partition,
        "batch_id INT, pos INT, market_hash_name STRING, paint_index INT",
    )


def distinct_entries(files: DataFrame) -> DataFrame:
    """Return the watchlist entries, deduplicated within each batch."""
    return scan_entries(files).drop("pos").distinct()


def daily_batch_id_expr(files: DataFrame, date_expr: str = "run_date") -> str:
    """Build the SQL expression for a date's batch ID: day of month modulo the number of batch files."""
    return f"try_mod(dayofmonth({date_expr}), {batch_files(files).count()})"


def daily_entries(
    entries: DataFrame, run_dates: DataFrame, batch_id_expr: str
) -> DataFrame:
    """Join each distinct `run_date` to the entries of the batch selected by `batch_id_expr`."""
    schedule = with_columns(
        run_dates.select("run_date").distinct(), batch_id=batch_id_expr
    )
    return schedule.join(entries, "batch_id").select("run_date", "batch_id", *ITEM_KEY)


def scheduled_entries(files: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Return the entries scheduled for each run date."""
    return daily_entries(distinct_entries(files), run_dates, daily_batch_id_expr(files))


def fetch_plan(files: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Return the scheduled entries for each run date, with the request path to fetch."""
    return with_columns(
        scheduled_entries(files, run_dates), request_path=request_path()
    )


def ingest_report(scheduled: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count responses, rejected responses and inserted rows for each `daily_entries` row, defaulting to zero."""
    entry_key = ["run_date", *ITEM_KEY]
    count_exprs = {
        "n_responses": "count(*)",
        "n_rejected": "count_if(outcome IN ('rejected', 'malformed'))",
        "rows_inserted": "sum(rows_inserted)",
    }
    report = scheduled.join(
        aggregate(outcomes, entry_key, *alias_exprs(count_exprs)), entry_key, "left"
    )
    return report.selectExpr(
        *scheduled.columns, *(f"coalesce({name}, 0) AS {name}" for name in count_exprs)
    )


def covered_sales(sales: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per sale and batch with a matching entry. `entries` must already be deduplicated.

    Entries covered by a wildcard in the same batch are dropped first. Each sale then matches at most one entry per
    batch in an equi-join, so the result needs no deduplication.
    """
    flagged = with_columns(
        entries,
        wildcard="bool_or(paint_index = 0) OVER (PARTITION BY batch_id, market_hash_name)",
    )
    pruned_entries = flagged.filter("paint_index = 0 OR NOT wildcard").selectExpr(
        "batch_id", "market_hash_name", "paint_index AS asked_index"
    )
    exploded_sales = sales.selectExpr(
        "*", "explode(array_distinct(array(paint_index, 0))) AS asked_index"
    )
    matched = exploded_sales.join(
        broadcast_if_small(pruned_entries), ["market_hash_name", "asked_index"]
    )
    return matched.select("batch_id", *sales.columns)


def coverage_report(sales: DataFrame, entries: DataFrame) -> DataFrame:
    """Report sale count, time range and freshness for each distinct entry and each sold item with no matching entry."""
    agg_funcs = {
        "n_sales": "sum",
        "first_sold_at": "min",
        "last_sold_at": "max",
        "last_snapshot_date": "max",
    }
    sale_metrics = sales.selectExpr(
        *ITEM_KEY,
        "1 AS n_sales",
        "sold_at AS first_sold_at",
        "sold_at AS last_sold_at",
        "_snapshot_date AS last_snapshot_date",
    )
    item_metrics = aggregate(
        sale_metrics.unionByName(entries, allowMissingColumns=True),
        ITEM_KEY,
        "count(batch_id) AS n_batches",
        *(f"{func}({name}) AS {name}" for name, func in agg_funcs.items()),
    )
    is_wildcard = "n_batches > 0 AND paint_index = 0"
    name_window = "OVER (PARTITION BY market_hash_name)"
    wildcard_rollup = item_metrics.selectExpr(
        *ITEM_KEY,
        "n_batches",
        f"bool_or({is_wildcard}) {name_window} AS under_wildcard",
        *(
            f"IF({is_wildcard}, {func}({name}) {name_window}, {name}) AS {name}"
            for name, func in agg_funcs.items()
        ),
    )
    return wildcard_rollup.filter("n_batches > 0 OR NOT under_wildcard").selectExpr(
        *ITEM_KEY,
        "CASE WHEN n_batches = 0 THEN 'unlisted' WHEN n_sales > 0 THEN 'covered' ELSE 'no_sales' END AS status",
        "n_batches",
        "coalesce(n_sales, 0) AS n_sales",
        "first_sold_at",
        "last_sold_at",
        "last_snapshot_date",
    )
