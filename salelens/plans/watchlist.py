"""Watchlist scheduling and coverage queries."""

from pyspark.sql import DataFrame, SparkSession

from salelens.operators import watchlist
from salelens.plans.inputs import Inputs
from salelens.schemas import ITEM_KEY, SALE_KEY


def watchlist_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries from the watchlist batch files."""
    return watchlist.scan_entries(Inputs(spark, data_dir).watchlist_files)


def watchlist_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries scheduled for each run date."""
    inputs = Inputs(spark, data_dir)
    return watchlist.scheduled_entries(inputs.watchlist_files, inputs.responses)


def fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests for each run date, with their encoded paths."""
    inputs = Inputs(spark, data_dir)
    return watchlist.fetch_plan(inputs.watchlist_files, inputs.responses)


def watchlist_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current sales covered by each watchlist batch."""
    inputs = Inputs(spark, data_dir)
    entries_df = watchlist.distinct_entries(inputs.watchlist_files)
    return watchlist.covered_sales(
        inputs.sales(*SALE_KEY, "sold_at", "price"), entries_df
    )


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report history depth and freshness per entry, plus sold items missing from the watchlist."""
    inputs = Inputs(spark, data_dir)
    entries_df = watchlist.distinct_entries(inputs.watchlist_files)
    return watchlist.coverage_report(
        inputs.sales(*ITEM_KEY, "sold_at", "_snapshot_date"), entries_df
    )
