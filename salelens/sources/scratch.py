"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_GROUP_BYTES = 16 * 2**20


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_root = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not scratch_root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        scratch_root = tempfile.mkdtemp(prefix="salelens-")
        atexit.register(shutil.rmtree, scratch_root, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_root)
    return scratch_root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that it can be reused without recomputation. Select the needed columns first."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet under the scratch root and read it back.

    Prefer this to `materialize` for large or wide DataFrames: Parquet is compressed, supports column pruning, and
    gives the planner size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "staged")
    with _eager_shuffle_cleanup(spark):
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete shuffle files as soon as a query finishes instead of waiting for garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
