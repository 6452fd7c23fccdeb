"""Submit independent Spark jobs concurrently so they don't wait on each other's straggler tasks."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from statistics import median_low
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run up to `max_workers` actions at a time in the caller's job group and return results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def estimate_cache_capacity_bytes(spark: SparkSession) -> int:
    """Estimate the total on-heap storage memory across executors, in bytes."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = [executor.totalOnHeapStorageMemory() for executor in executors]
    # The list includes the driver, which only runs tasks in local mode.
    return median_low(storage_bytes or [0]) * max(1, len(storage_bytes) - 1)
