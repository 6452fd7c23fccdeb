"""Queries that decode, validate, load and audit the raw feed responses."""

from pyspark.sql import DataFrame, SparkSession

from salelens.jobs import feed_checks, ingest
from salelens.operators import feed, feed_audit
from salelens.plans.inputs import Inputs, new_warehouse
from salelens.sources.scratch import new_scratch_path


def response_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as failed, malformed, empty or containing records."""
    decoded = feed.decode(Inputs(spark, data_dir).responses)
    return decoded.select(
        "response_id", "run_date", "market_hash_name", "status", "n_records"
    )


def response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw records, before validation."""
    return feed.raw_records(Inputs(spark, data_dir).responses)


def validate_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations of the sale record schema, by record and field path."""
    return feed.violations(Inputs(spark, data_dir).responses)


def flatten_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the priced sales from accepted responses into the sales table schema."""
    return feed.flat_sales(feed.validate_responses(Inputs(spark, data_dir).responses))


def quarantine_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid responses to the quarantine table and read it back."""
    return ingest.quarantine_responses(
        Inputs(spark, data_dir).responses, new_warehouse(spark)
    )


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's response and record counts by outcome."""
    return feed.reconciliation_report(
        feed.validate_responses(Inputs(spark, data_dir).responses)
    )


def daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ingest for every day with responses, and return its report per watchlist entry."""
    inputs = Inputs(spark, data_dir)
    return ingest.daily_ingest(
        inputs.watchlist_files, inputs.responses, new_warehouse(spark)
    )


def raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all raw records, and return the archive counts per slug."""
    return feed_checks.archive_responses(
        Inputs(spark, data_dir).responses, new_warehouse(spark)
    )


def feed_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all raw records, and summarise each response's history depth and prices."""
    return feed_checks.probe_feed(
        Inputs(spark, data_dir).responses, new_warehouse(spark)
    )


def first_sale_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first sale in each response, with its attachments and reference prices."""
    return feed_audit.first_sales(Inputs(spark, data_dir).responses)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a schema drift report of missing fields and sticker price type changes."""
    return feed_checks.report_drift(
        Inputs(spark, data_dir).responses, new_scratch_path(spark, "report")
    )


def field_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the feed's optional nested fields are populated, per weapon type."""
    return feed_audit.field_population(Inputs(spark, data_dir).responses)


def unknown_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed fields that are dropped because they are not in the schema."""
    return feed_audit.unknown_fields(Inputs(spark, data_dir).responses)
