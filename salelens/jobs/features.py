"""Jobs that build, incrementally refresh and compact the feature table."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from salelens.functions.prices import OUTLIER_RATIO_THRESHOLD
from salelens.functions.syntax import is_one_of
from salelens.jobs.ingest import ingest_responses
from salelens.operators.features import (
    build_current_features,
    build_change_feed,
    build_feature_changes,
    source_columns,
)
from salelens.operators.key_filter import SaleFilter
from salelens.operators.versions import current_sales_for_keys
from salelens.schemas import FEATURES
from salelens.sources.feature_table import FEATURE_ROWS
from salelens.sources.folders import Folder
from salelens.sources.warehouse import Warehouse


def write_features(
    warehouse: Warehouse,
    versions: DataFrame | None = None,
    threshold: float = OUTLIER_RATIO_THRESHOLD,
) -> DataFrame:
    """Rebuild the feature table from the warehouse sales table or another sales log, and return it.

    Sales with a price ratio above the threshold are excluded.
    """
    if versions is None:
        with _track_unprocessed_loads(warehouse):
            return write_features(warehouse, warehouse.sales.read(), threshold)
    warehouse.features.rebuild(
        build_current_features(versions, FEATURE_ROWS, threshold)
    )
    return warehouse.features.read().select(*FEATURES)


def refresh_features(
    responses: DataFrame,
    warehouse: Warehouse,
    threshold: float = OUTLIER_RATIO_THRESHOLD,
) -> DataFrame:
    """Ingest landed responses, incrementally refresh the feature table, and return its inserts, updates and deletes.

    Only sales affected by new loads are recomputed. The refresh is idempotent, so an interrupted run is safe to retry.
    Use the same threshold that the table was built with.
    """
    ingest_responses(responses, warehouse)
    with _track_unprocessed_loads(warehouse) as is_unprocessed:
        versions = warehouse.sales.read()
        affected_keys = SaleFilter(versions.filter(is_unprocessed))
        existing_features = warehouse.features.read(affected_keys.roughly)
        sales = current_sales_for_keys(
            versions, affected_keys, source_columns(FEATURE_ROWS)
        )
        changes = warehouse.features.apply(build_feature_changes(sales, threshold))
    return build_change_feed(existing_features, changes)


def compact_features(warehouse: Warehouse) -> None:
    """Compact the feature table's accumulated changes into a new snapshot."""
    warehouse.features.compact()


@contextmanager
def _track_unprocessed_loads(warehouse: Warehouse) -> Iterator[str]:
    """Yield a predicate for sales loads not yet applied to the feature table, and mark them processed on success.

    Marker files are stored inside the sales table directory, so they are discarded when the table is replaced by a
    compacted copy with renumbered loads.
    """
    markers = Folder(warehouse.spark, f"{warehouse.sales.path}/_in_features")
    stored_loads = {
        f"{table.source}-{load}"
        for table in warehouse.sales.sources()
        for load in table.loads()
    }
    unprocessed_loads = sorted(stored_loads.difference(markers.names()))
    yield is_one_of("concat(source, '-', string(load))", unprocessed_loads)
    for load in unprocessed_loads:
        markers.touch(load)
