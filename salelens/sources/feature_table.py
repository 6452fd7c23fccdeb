"""Merge-on-read feature table: a full snapshot plus a change log of later inserts, updates and deletes.

Applying changes writes only the changed rows, regardless of table size. `compact` merges them into a new snapshot.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salelens.schemas import FEATURES, SALE_KEY, Schema
from salelens.sources.table import WriteDistribution, Table

# `_ingested_at` identifies the sale version a row was built from. For a deleted row, only the key is meaningful.
FEATURE_ROWS: Schema = {**FEATURES, "_ingested_at": "TIMESTAMP"}
FEATURE_CHANGES: Schema = {**FEATURE_ROWS, "_deleted": "BOOLEAN"}


@dataclass(frozen=True)
class FeatureTable:
    """A feature table with one row per usable current sale."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether any snapshots or changes have been written."""
        return bool(self._snapshots.loads() or self._changes.loads())

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current state of the table. Later writes don't affect the returned DataFrame.

        `key_filter` filters by sale key and is applied to the snapshot and the changes before they are merged.
        """
        snapshots = self._snapshots
        changes = self._changes
        if not changes.loads():
            return key_filter(snapshots.read_newest())
        changes_df = key_filter(changes.read())
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(SALE_KEY)} ORDER BY load DESC) AS recency"
        upserts_df = (
            changes_df.selectExpr("*", rank_expr)
            .filter("recency = 1 AND NOT _deleted")
            .select(*FEATURE_ROWS)
        )
        if not snapshots.loads():
            return upserts_df
        return (
            key_filter(snapshots.read_newest())
            .join(changes_df, list(SALE_KEY), "left_anti")
            .unionByName(upserts_df)
        )

    def rebuild(self, df: DataFrame) -> None:
        """Replace all rows by writing a new snapshot."""
        self._snapshots.append(df)

    def apply(self, changes_df: DataFrame) -> DataFrame:
        """Append changes to the change log and return them as stored. Expects at most one change per sale."""
        table = self._changes
        return table.read_load(table.append(changes_df))

    def compact(self) -> None:
        """Merge the change log into a new snapshot so that reads need no join."""
        self.rebuild(self.read())

    @property
    def _snapshots(self) -> Table:
        return self._table("snapshots", FEATURE_ROWS)

    @property
    def _changes(self) -> Table:
        return self._table(f"changes-{self._snapshots.next_load()}", FEATURE_CHANGES)

    def _table(self, name: str, schema: Schema) -> Table:
        return Table(
            self.spark,
            f"{self.path}/{name}",
            schema,
            order=SALE_KEY,
            placement=WriteDistribution.SORTED,
        )
