"""Input tables in a data directory, and the common views that queries build on."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salelens.operators import features, versions
from salelens.operators.splits import TemporalSplit, temporal_split
from salelens.sources import readers
from salelens.sources.scratch import materialize, new_scratch_path
from salelens.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Inputs:
    """Read-only access to the tables in a data directory."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    @property
    def watchlist_files(self) -> DataFrame:
        """The watchlist's YAML files."""
        return readers.read_watchlist(self.spark, self.path("watchlist_files"))

    @property
    def responses(self) -> DataFrame:
        """The raw feed responses."""
        return readers.read_responses(self.spark, self.path("sale_responses"))

    @property
    def versions(self) -> DataFrame:
        """The sale version log."""
        return readers.read_sale_versions(self.spark, self.path("sale_versions"))

    @property
    def listings(self) -> DataFrame:
        """The snapshots of active listings."""
        return readers.read_listings(self.spark, self.path("listing_snapshots"))

    @property
    def store(self) -> DataFrame:
        """The saved linear models."""
        return readers.read_saved_models(self.spark, self.path("saved_models"))

    @property
    def tier_entries(self) -> DataFrame:
        """The lookup table of collector-assigned tiers for patterns and finishes."""
        return readers.read_pattern_tiers(self.spark, self.path("pattern_tiers"))

    def sales(self, *columns: str) -> DataFrame:
        """Select columns from the current version of each sale."""
        return versions.current_sales(self.versions, columns)

    def derived(self, *columns: str) -> DataFrame:
        """Select stored or derived columns for all current sales."""
        return features.derive_columns(
            self.sales(*features.source_columns(columns)), columns
        )

    def priced_sales(self, *columns: str) -> DataFrame:
        """Select stored or derived columns for current sales with positive prices."""
        return features.current_priced_sales(self.versions, columns)

    def features(self, *columns: str) -> DataFrame:
        """Select stored or derived columns for eligible sales: current sales passing the price and outlier filters."""
        return features.build_current_features(self.versions, columns)

    def materialized_features(self, *columns: str) -> DataFrame:
        """Materialize `features` for operators that make multiple passes over the data."""
        return materialize(self.features(*columns))

    def split(self, *columns: str) -> TemporalSplit:
        """Split `features`, including `sold_at`, chronologically into training and test sets."""
        return temporal_split(
            self.materialized_features(*dict.fromkeys([*columns, "sold_at"]))
        )


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared checkpoint directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))
