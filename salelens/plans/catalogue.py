"""Registry for looking up and running queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salelens.plans import (
    feed,
    premiums,
    profiling,
    sales,
    scoring,
    splits,
    steps,
    streams,
    training,
    watchlist,
)
from salelens.plans.inputs import Inputs
from salelens.sources.table import publish_snapshot

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        watchlist,
        feed,
        sales,
        profiling,
        premiums,
        splits,
        training,
        scoring,
        streams,
        steps,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(
    query: str, inputs: Inputs, report_folder: str | None = None
) -> DataFrame:
    """Run a named query on the input tables, and write the result to `report_folder` if provided."""
    result = QUERIES[query](inputs.spark, inputs.folder)
    return (
        publish_snapshot(result, f"{report_folder}/{query}")
        if report_folder
        else result
    )
