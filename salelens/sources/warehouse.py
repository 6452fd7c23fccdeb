"""Warehouse table definitions and storage layouts."""

from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from salelens import schemas
from salelens.functions.dates import SOLD_MONTH, month_key
from salelens.sources.feature_table import FeatureTable
from salelens.sources.table import WriteDistribution, Table

ARCHIVE_SHARDS = 16


def archive_shard(slug_expr: str) -> str:
    """Return a SQL expression that hashes a slug to its archive partition.

    Slugs are not used as partition values because they have high cardinality and may be unsafe in directory names.
    """
    return f"int(pmod(xxhash64({slug_expr}), {ARCHIVE_SHARDS}))"


@dataclass(frozen=True)
class Warehouse:
    """A root directory with one table per subdirectory. Appends go to the partition named by `source`."""

    spark: SparkSession
    root: str
    source: str = "appended"

    def written_by(self, source: str) -> "Warehouse":
        """Return a copy that writes as `source`, for a job with its own load numbers."""
        return replace(self, source=source)

    def path(self, name: str) -> str:
        """Return the path of a subdirectory."""
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def sales(self) -> Table:
        """All ingested sale versions, partitioned by sale month and sorted by sale key."""
        return self._partitioned(
            "sales", schemas.SALES, {"sold_month": SOLD_MONTH}, schemas.SALE_KEY
        )

    @property
    def quarantine(self) -> Table:
        """Rejected responses, stored as JSON Lines."""
        return self._side_table("quarantine", schemas.QUARANTINE, "json")

    @property
    def outcomes(self) -> Table:
        """The ingestion outcome of each response."""
        return self._side_table("outcomes", schemas.OUTCOMES)

    @property
    def archive(self) -> Table:
        """Unvalidated sale records, stored as JSON Lines."""
        partitions = {"shard": archive_shard("slug")}
        order = ("slug", "response_id", "pos")
        return self._partitioned("archive", schemas.ARCHIVE, partitions, order, "json")

    @property
    def listings(self) -> Table:
        """Listing snapshots, partitioned by snapshot month and sorted by date, item name and listing ID."""
        partitions = {"snapshot_month": month_key("_snapshot_date")}
        order = ("_snapshot_date", "market_hash_name", "listing_id")
        return self._partitioned("listings", schemas.LISTINGS, partitions, order)

    @property
    def features(self) -> FeatureTable:
        """The feature table for current sales."""
        return FeatureTable(self.spark, self.path("features"))

    @property
    def saved_models(self) -> Table:
        """The linear model store, with one snapshot per change."""
        return Table(self.spark, self.path("saved_models"), schemas.SAVED_MODELS)

    def _partitioned(
        self,
        name: str,
        schema: schemas.Schema,
        partitions: dict[str, str],
        order: tuple[str, ...],
        format: str = "parquet",
    ) -> Table:
        return Table(
            self.spark,
            self.path(name),
            schema,
            partitions,
            order,
            format,
            self.source,
            WriteDistribution.SPREAD,
        )

    def _side_table(
        self, name: str, schema: schemas.Schema, format: str = "parquet"
    ) -> Table:
        return Table(
            self.spark,
            self.path(name),
            schema,
            {},
            (),
            format,
            self.source,
            WriteDistribution.GATHERED,
        )
