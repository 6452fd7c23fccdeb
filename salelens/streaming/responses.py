"""Streaming jobs that process feed responses from a landing zone."""

from functools import partial

from pyspark.sql import DataFrame

from salelens.jobs.ingest import store_checked
from salelens.models import saved
from salelens.operators import feed, feed_audit
from salelens.operators.features import build_features
from salelens.schemas import RESPONSES, SALE_KEY, Schema
from salelens.sources.table import Table
from salelens.sources.warehouse import Warehouse
from salelens.streaming.landing import LandingZone, run_available_now

_DAILY_DRIFT_SCHEMA: Schema = {
    "run_date": "DATE",
    "path": "STRING",
    "code": "STRING",
    "n_records": "BIGINT",
    "n_responses": "BIGINT",
    "first_fetched_at": "TIMESTAMP",
    "share": "DOUBLE",
}


def stream_ingest(landing: LandingZone, warehouse: Warehouse) -> DataFrame:
    """Ingest new responses into the sales and quarantine tables, and return all streaming ingestion outcomes so far.

    This also acts as an upsert, because sales are deduplicated to their latest version on read. The batch ID is used
    as the load number, so tables that have already committed a replayed batch skip it.
    """
    validated_df = feed.validate_responses(landing.stream(RESPONSES))
    write_batch = partial(store_checked, warehouse=warehouse.written_by("stream"))
    run_available_now(
        validated_df.writeStream.foreachBatch(write_batch), warehouse, "ingest"
    )
    outcomes_df = warehouse.outcomes.read().filter("source = 'stream'")
    return outcomes_df.select(
        "response_id", "run_date", "outcome", "rows_inserted", "price_sum"
    )


def stream_drift(landing: LandingZone, warehouse: Warehouse) -> DataFrame:
    """Update and return the daily counts and shares of each type of schema drift in incoming responses."""
    table = Table(warehouse.spark, warehouse.path("daily_drift"), _DAILY_DRIFT_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(feed_audit.daily_drift_shares(batch_df))

    counts_df = feed_audit.daily_drift_counts(landing.stream(RESPONSES))
    # The state holds only a few pre-aggregated rows per day, and each state partition writes a file per batch.
    settings = {"spark.sql.shuffle.partitions": "2"}
    run_available_now(
        counts_df.writeStream.outputMode("complete").foreachBatch(write_batch),
        warehouse,
        "drift",
        settings,
    )
    return table.read_newest()


def stream_scores(
    landing: LandingZone, store: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Score new usable sales with the champion appraisal model, append their fair prices, and return all scores."""
    id_columns = ("response_id", "pos", *SALE_KEY)
    sales_df = feed.flat_sales(feed.validate_responses(landing.stream(RESPONSES)))
    features_df = build_features(sales_df, (*id_columns, *saved.SCORING_COLUMNS))
    scored_df = saved.score_sales(
        features_df, store.filter("target = 'target_c'"), (*id_columns, "price")
    )
    output_df = scored_df.select(
        *id_columns, "price", "model_id", "multiplier", "fair_price"
    )
    path = warehouse.path("streamed_scores")
    run_available_now(
        output_df.writeStream.format("parquet").option("path", path),
        warehouse,
        "scores",
    )
    return warehouse.spark.read.schema(output_df.schema).parquet(path)
