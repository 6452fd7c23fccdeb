"""Jobs that ingest raw responses into the warehouse."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salelens.concurrency import run_concurrently
from salelens.functions.prices import PRICE_COLUMNS
from salelens.jobs.ledger import process_new_responses
from salelens.operators import feed, watchlist
from salelens.operators.frames import (
    aggregate,
    broadcast_if_small,
    create_small_dataframe,
    with_columns,
)
from salelens.operators.key_filter import SaleFilter
from salelens.operators.versions import merged_sales
from salelens.schemas import ITEM_KEY, RESPONSES, SALE_KEY, SALES
from salelens.sources.scratch import stage_to_parquet
from salelens.sources.table import publish_snapshot
from salelens.sources.warehouse import Warehouse

_INGEST = "ingest"
_REPLAY = "replay"


def store_checked(checked: DataFrame, load: int, warehouse: Warehouse) -> None:
    """Append the sales, quarantine records and outcomes of validated responses under one load ID."""
    checked = stage_to_parquet(checked)
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.sales.append(feed.flat_sales(checked), load),
            lambda: warehouse.quarantine.append(feed.quarantine_records(checked), load),
            lambda: warehouse.outcomes.append(feed.outcomes(checked), load),
        ],
    )


def ingest_responses(responses: DataFrame, warehouse: Warehouse) -> None:
    """Load responses incrementally, skipping those loaded by previous runs."""

    def write_batch(batch: DataFrame, load: int) -> None:
        store_checked(
            feed.validate_responses(batch), load, warehouse.written_by(_INGEST)
        )

    process_new_responses(responses, warehouse.path(f"ledgers/{_INGEST}"), write_batch)


def plan_requests(
    watchlist_files: DataFrame, run_dates: Sequence[date], report_folder: str
) -> DataFrame:
    """Write and return the requests that a fetcher must make on the given run dates."""
    plan = watchlist.fetch_plan(
        watchlist_files, _create_run_dates_df(watchlist_files.sparkSession, run_dates)
    )
    return publish_snapshot(plan, f"{report_folder}/fetch_plan")


def daily_ingest(
    watchlist_files: DataFrame,
    responses: DataFrame,
    warehouse: Warehouse,
    run_dates: Sequence[date] = (),
) -> DataFrame:
    """Load the responses for each day's watchlist batch and report the outcome per watchlist entry.

    If no run dates are given, all dates with responses are processed. Responses that match no watchlist entry for
    their run date are ignored.
    """
    run_date_filter = F.col("run_date").isin(*run_dates) if run_dates else F.lit(True)
    run_dates_df = (
        _create_run_dates_df(warehouse.spark, run_dates) if run_dates else responses
    )
    entries, batch_id = run_concurrently(
        warehouse.spark,
        [
            lambda: broadcast_if_small(watchlist.distinct_entries(watchlist_files)),
            lambda: watchlist.daily_batch_id_expr(watchlist_files),
        ],
    )
    keyed_responses = with_columns(
        responses.filter(run_date_filter),
        batch_id=batch_id,
        paint_index="coalesce(paint_index, 0)",
    )
    ingest_responses(
        keyed_responses.join(entries, ["batch_id", *ITEM_KEY], "left_semi").select(
            *RESPONSES
        ),
        warehouse,
    )

    outcomes = (
        warehouse.outcomes.read()
        .filter(f"source = '{_INGEST}'")
        .filter(run_date_filter)
    )
    report = watchlist.ingest_report(
        watchlist.daily_entries(entries, run_dates_df, batch_id), outcomes
    )
    return publish_snapshot(report, warehouse.path("reports/ingest"))


def upsert_sales(
    responses: DataFrame, warehouse: Warehouse, columns: Sequence[str] = tuple(SALES)
) -> DataFrame:
    """Upsert raw responses into the sales table and return the current sales with the merge result for each.

    Uses merge-on-read: new versions are appended and take precedence at read time, so existing month partitions are
    never rewritten.
    """
    first_new_load = warehouse.written_by(_INGEST).sales.next_load()
    ingest_responses(responses, warehouse)
    return merged_sales(
        warehouse.sales.read(),
        f"source != '{_INGEST}' OR load < {first_new_load}",
        columns,
    )


def quarantine_responses(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Validate responses, quarantine each invalid one once, and return the quarantine records. No sales are loaded."""
    quarantine = warehouse.written_by("check").quarantine

    def write_batch(batch: DataFrame, load: int) -> None:
        quarantine.append(feed.quarantine_records(feed.validate_responses(batch)), load)

    process_new_responses(responses, warehouse.path("ledgers/check"), write_batch)
    return quarantine.read().filter("source = 'check'").select(*quarantine.schema)


def replay_quarantine(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load the valid sales from quarantined responses and return the merge result for each recovered sale.

    Each response is replayed once. Invalid records are not repaired and stay in quarantine. A recovered sale keeps
    the version of its response, so it never supersedes a newer version.
    """
    replay_table = warehouse.written_by(_REPLAY).sales
    quarantined_ids = broadcast_if_small(
        warehouse.quarantine.read().filter("pos IS NOT NULL").select("response_id")
    )
    process_new_responses(
        stage_to_parquet(responses.join(quarantined_ids, "response_id", "left_semi")),
        warehouse.path(f"ledgers/{_REPLAY}"),
        lambda batch, load: replay_table.append(feed.flatten_valid_sales(batch), load),
    )
    versions = replay_table.read()
    recovered = aggregate(
        versions.filter(f"source = '{_REPLAY}'"), SALE_KEY, "count(*) AS n_recovered"
    )
    report_columns = (*SALE_KEY, "sold_at", *PRICE_COLUMNS, "_ingested_at")
    merged = merged_sales(
        SaleFilter(recovered).roughly(versions),
        f"source != '{_REPLAY}'",
        report_columns,
    )
    return recovered.join(merged, list(SALE_KEY))


def _create_run_dates_df(spark: SparkSession, run_dates: Sequence[date]) -> DataFrame:
    return create_small_dataframe(
        spark, [(run_date,) for run_date in run_dates], {"run_date": "DATE"}
    )
