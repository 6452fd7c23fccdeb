"""Landing zone file sources and helpers for running streaming queries."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from salelens.schemas import Schema, to_ddl
from salelens.sources.readers import read_with_schema
from salelens.sources.scratch import new_scratch_path
from salelens.sources.warehouse import Warehouse

MAX_BATCH_BYTES = 64 * 2**30
# Equivalent to MAX_BATCH_BYTES at a typical file size.
_MAX_BATCH_FILES = 512

_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class LandingZone:
    """A Parquet directory read in micro-batches, limited by `files_per_batch` if set, otherwise `bytes_per_batch`."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    bytes_per_batch: int = MAX_BATCH_BYTES

    def stream(self, schema: Schema) -> DataFrame:
        """Read the directory recursively as a stream with the given schema, regardless of file age."""
        reader = self.spark.readStream.schema(to_ddl(schema)).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if self.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
                self.path
            )
        return reader.option("maxBytesPerTrigger", self.bytes_per_batch).parquet(
            self.path
        )


def replay_table(
    spark: SparkSession, path: str, schema: Schema, n_batches: int = 3
) -> LandingZone:
    """Return a landing zone that replays a table's rows unchanged in micro-batches, to backfill a streaming job.

    The table's files are streamed in place. A table with too few files is first repartitioned into scratch space.
    """
    df = read_with_schema(spark, path, schema)
    n_files = len(df.inputFiles())
    if n_files > n_batches * _MAX_BATCH_FILES:
        return LandingZone(spark, path)
    if n_files >= n_batches:
        return LandingZone(spark, path, n_files // n_batches)
    landing_path = new_scratch_path(spark, "landing")
    files_per_batch = max(
        spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions() // n_batches
    )
    df.repartition(n_batches * files_per_batch).write.parquet(landing_path)
    return LandingZone(spark, landing_path, min(files_per_batch, _MAX_BATCH_FILES))


def run_available_now(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Run a streaming query over all available data, resuming from its checkpoint in the warehouse."""
    with running(writer.trigger(availableNow=True), warehouse, name, settings) as query:
        query.awaitTermination()


@contextmanager
def running(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    settings: Mapping[str, str] | None = None,
) -> Iterator[StreamingQuery]:
    """Start a streaming query, resuming from its checkpoint in the warehouse, and stop it when the block exits."""
    with _temporary_conf(warehouse.spark, settings or {}):
        query = writer.option(
            "checkpointLocation", warehouse.path(f"checkpoints/{name}")
        ).start()
    try:
        yield query
    finally:
        query.stop()


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings.

    A streaming query cannot be configured individually: it copies the session's settings when it starts.
    """
    with _QUERY_START_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
