"""Queries that replay a table through a streaming job in multiple micro-batches and return the stored output."""

from pyspark.sql import DataFrame, SparkSession

from salelens.operators.versions import current_sales
from salelens.plans.inputs import Inputs, new_warehouse
from salelens.plans.sales import MERGED_COLUMNS
from salelens.schemas import RESPONSES, SALES
from salelens.streaming import responses, versions
from salelens.streaming.landing import LandingZone, replay_table


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the responses as a stream, and return the outcome of each."""
    return responses.stream_ingest(
        _replay_responses(spark, data_dir), new_warehouse(spark)
    )


def incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed responses into a copy of the version log, and return the current sales."""
    warehouse = new_warehouse(spark)
    warehouse.sales.append(Inputs(spark, data_dir).versions)
    responses.stream_ingest(_replay_responses(spark, data_dir), warehouse)
    return current_sales(warehouse.sales.read(), MERGED_COLUMNS)


def stream_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily schema drift counts and rates for the streamed responses."""
    return responses.stream_drift(
        _replay_responses(spark, data_dir), new_warehouse(spark)
    )


def stream_score_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fair price of each eligible sale in the streamed responses with the appraisal champion model."""
    return responses.stream_scores(
        _replay_responses(spark, data_dir),
        Inputs(spark, data_dir).store,
        new_warehouse(spark),
    )


def stream_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table incrementally from the streamed version log."""
    landing_zone = _replay_versions(spark, data_dir)
    num_partitions = _state_partitions(spark, data_dir)
    return versions.stream_features(
        landing_zone, new_warehouse(spark), state_partitions=num_partitions
    )


def stream_daily_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales volume and premium per day and wear bucket incrementally from the streamed version log."""
    landing_zone = _replay_versions(spark, data_dir)
    num_partitions = _state_partitions(spark, data_dir)
    return versions.stream_daily_premium(
        landing_zone, new_warehouse(spark), state_partitions=num_partitions
    )


def _state_partitions(spark: SparkSession, data_dir: str) -> int:
    return max(
        Inputs(spark, data_dir).versions.rdd.getNumPartitions(),
        spark.sparkContext.defaultParallelism,
    )


def _replay_responses(spark: SparkSession, data_dir: str) -> LandingZone:
    return replay_table(
        spark, Inputs(spark, data_dir).path("sale_responses"), RESPONSES
    )


def _replay_versions(spark: SparkSession, data_dir: str) -> LandingZone:
    return replay_table(spark, Inputs(spark, data_dir).path("sale_versions"), SALES)
