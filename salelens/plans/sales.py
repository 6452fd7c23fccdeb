"""Queries that maintain and describe the sales, listings and feature tables."""

from pyspark.sql import DataFrame, SparkSession

from salelens.jobs import features, ingest, tables
from salelens.operators import feed_audit, listings, versions
from salelens.plans.inputs import Inputs, new_warehouse
from salelens.schemas import SALE_KEY

# Columns returned for each sale after an upsert.
MERGED_COLUMNS = (
    *SALE_KEY,
    "sold_at",
    "price",
    "ref_base_price",
    "ref_predicted_price",
    "ref_quantity",
    "_ingested_at",
    "_snapshot_date",
)


def sales_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each sale."""
    return versions.current_sales(Inputs(spark, data_dir).versions)


def sales_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default exploratory SQL query against the current sales."""
    return tables.query_sales(Inputs(spark, data_dir).versions).rows


def sales_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time totals of the sales table as of each month end."""
    return versions.month_end_totals(Inputs(spark, data_dir).versions)


def version_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, corrected, reappraised and replayed sale versions per run."""
    return versions.version_churn(Inputs(spark, data_dir).versions)


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of sales, items and patterns in the version log, per month and overall."""
    return versions.estimate_cardinalities(Inputs(spark, data_dir).versions)


def blue_gem_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in the current sales' schemaless `blue_gem` JSON."""
    return feed_audit.blue_gem_keys(Inputs(spark, data_dir).sales("blue_gem"))


def sales_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the version log into a new sales table, and summarise each monthly partition."""
    return tables.backfill_sales(Inputs(spark, data_dir).versions, new_warehouse(spark))


def sales_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the version log by dropping superseded versions, and report the rows retained per month."""
    return tables.compact_sales(Inputs(spark, data_dir).versions, new_warehouse(spark))


def sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all responses into a copy of the version log, and return each current sale with its merge outcome."""
    inputs = Inputs(spark, data_dir)
    warehouse = new_warehouse(spark)
    warehouse.sales.append(inputs.versions)
    return ingest.upsert_sales(inputs.responses, warehouse, MERGED_COLUMNS)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all responses into a copy of the version log, then recover valid sales from quarantined responses."""
    inputs = Inputs(spark, data_dir)
    warehouse = new_warehouse(spark)
    warehouse.sales.append(inputs.versions)
    ingest.ingest_responses(inputs.responses, warehouse)
    return ingest.replay_quarantine(inputs.responses, warehouse)


def sales_month_range(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: int | None = 202603,
    last_month: int | None = 202605
) -> DataFrame:
    """Write the current sales partitioned by month, and read back a range of months."""
    warehouse = new_warehouse(spark)
    tables.compact_sales(Inputs(spark, data_dir).versions, warehouse)
    return tables.sales_in_months(warehouse, first_month, last_month)


def listings_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all listing snapshots to a new table and read it back."""
    return tables.append_listings(
        Inputs(spark, data_dir).listings, new_warehouse(spark)
    )


def listing_ask_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's daily asking price with the item's last sale before that day."""
    inputs = Inputs(spark, data_dir)
    return listings.ask_premium(
        inputs.listings, inputs.sales(*SALE_KEY, "sold_at", "price")
    )


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table and read it back."""
    return features.write_features(
        new_warehouse(spark), Inputs(spark, data_dir).versions
    )


def feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version log and its features, ingest all responses, and report changes to the feature table."""
    inputs = Inputs(spark, data_dir)
    warehouse = new_warehouse(spark)
    warehouse.sales.append(inputs.versions)
    features.write_features(warehouse)
    return features.refresh_features(inputs.responses, warehouse)
