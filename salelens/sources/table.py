"""Append-only partitioned tables written as numbered loads: `sales/source=ingest/load=3/sold_month=202607/`.

Each load is written to a staging directory and committed by rename, so loads are atomic and idempotent. Existing
data is never overwritten, and tables can be read directly with `spark.read`. The file system must support atomic
directory renames, and each source must have only one writer at a time.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from enum import Enum, auto
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from salelens.schemas import Schema, to_ddl
from salelens.sources.folders import Folder

_SOURCE_PREFIX = "source="
_LOAD_PREFIX = "load="
_WRITERS_PER_PARTITION = 4


class WriteDistribution(Enum):
    """Strategy for distributing a load's rows across output files."""

    AS_COMPUTED = auto()
    # Keep the existing partitioning and sort within each file.
    SORTED = auto()
    # Rebalance into a few files instead of one per input task, for tables far smaller than their input.
    GATHERED = auto()
    # Salt each partition across a few tasks, splitting skewed partitions further. Sort within each file.
    SPREAD = auto()
    # Sort globally so that key lookups skip most files. Requires a sampling pass and unique keys.
    CLUSTERED = auto()


@dataclass(frozen=True)
class Table:
    """An append-only, file-based table.

    `partitions` maps integer partition columns to their SQL expressions, and `order` lists the sort columns.
    When several jobs write to one table, each is a `source` with its own load numbers; `read` covers all sources.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partitions: Mapping[str, str] = field(default_factory=dict)
    order: tuple[str, ...] = ()
    format: str = "parquet"
    source: str | None = None
    placement: WriteDistribution = WriteDistribution.AS_COMPUTED

    @cached_property
    def folder(self) -> Folder:
        """The directory containing this source's loads."""
        return Folder(
            self.spark,
            f"{self.path}/{_SOURCE_PREFIX}{self.source}" if self.source else self.path,
        )

    def sources(self) -> list["Table"]:
        """Return a `Table` for each source that has written to this table."""
        names = Folder(self.spark, self.path).names(_SOURCE_PREFIX)
        return [
            replace(self, source=name.removeprefix(_SOURCE_PREFIX)) for name in names
        ]

    def loads(self) -> list[int]:
        """Return the committed load numbers in ascending order."""
        return sorted(
            int(name.removeprefix(_LOAD_PREFIX))
            for name in self.folder.names(_LOAD_PREFIX)
        )

    def has_load(self, load: int) -> bool:
        """Return whether the load has been committed."""
        return self.folder.has(f"{_LOAD_PREFIX}{load}")

    def next_load(self) -> int:
        """Return the highest load number plus one, or 0 if there are no loads."""
        return max(self.loads(), default=-1) + 1

    def read(self) -> DataFrame:
        """Read all rows, with the partition columns last. Filters on those columns prune partitions."""
        lineage_schema = (
            {"source": "STRING", "load": "BIGINT"}
            if self.source
            else {"load": "BIGINT"}
        )
        return self._read(Folder(self.spark, self.path), lineage_schema)

    def read_load(self, load: int) -> DataFrame:
        """Read one of this source's loads. Return an empty DataFrame if it does not exist."""
        return self._read(
            Folder(self.spark, self.folder.entry(f"{_LOAD_PREFIX}{load}")), {}
        )

    def read_newest(self) -> DataFrame:
        """Read the latest load, for tables where each load is a full snapshot that supersedes the previous one."""
        return self.read_load(self.next_load() - 1)

    def append(self, df: DataFrame, load: int | None = None) -> int:
        """Write `df` as the given load or the next one, matching columns by name, and return the load number.

        Empty input is a no-op for a partitioned table. An unpartitioned table commits the empty load.
        """
        load = self.next_load() if load is None else load
        if not self.has_load(load):
            with self.folder.staging() as staging_dir:
                self._write(df, staging_dir, self.partitions)
                if not self.partitions or self._subfolders(
                    staging_dir, next(iter(self.partitions))
                ):
                    self.folder.rename(staging_dir, f"{_LOAD_PREFIX}{load}")
        return load

    def append_loads(self, df: DataFrame, load: str) -> None:
        """Write several loads in one pass, numbered by the SQL expression `load`. Fail if a load already exists."""
        with self.folder.staging() as staging_dir:
            self._write(df, staging_dir, {"load": load, **self.partitions})
            for name in self._subfolders(staging_dir, _LOAD_PREFIX):
                self.folder.rename(f"{staging_dir}/{name}", name)

    def conformed(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the table schema by selecting columns by name and casting them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {sql_type}) AS `{name}`"
                for name, sql_type in self.schema.items()
            )
        )

    def _read(self, folder: Folder, lineage_schema: Schema) -> DataFrame:
        schema = {
            **self.schema,
            **lineage_schema,
            **dict.fromkeys(self.partitions, "INT"),
        }
        return (
            self.spark.read.format(self.format)
            .schema(to_ddl(schema))
            .load([folder.path] if folder.exists() else [])
        )

    def _write(self, df: DataFrame, name: str, partitions: Mapping[str, str]) -> None:
        df = self.conformed(df).selectExpr(
            "*", *(f"{expr} AS {column}" for column, expr in partitions.items())
        )
        writer = (
            self._placed(df, [*partitions])
            .write.format(self.format)
            .partitionBy(*partitions)
        )
        writer.save(self.folder.entry(name))

    def _placed(self, df: DataFrame, partition_columns: list[str]) -> DataFrame:
        match self.placement:
            case WriteDistribution.SORTED:
                return df.sortWithinPartitions(*partition_columns, *self.order)
            case WriteDistribution.GATHERED:
                return df.hint("rebalance")
            case WriteDistribution.SPREAD:
                salt_expr = f"pmod(xxhash64({', '.join(self.order)}), {_WRITERS_PER_PARTITION}) AS _salt"
                balanced_df = (
                    df.selectExpr("*", salt_expr)
                    .hint("rebalance", *partition_columns, "_salt")
                    .drop("_salt")
                )
                return balanced_df.sortWithinPartitions(*partition_columns, *self.order)
            case WriteDistribution.CLUSTERED:
                return df.orderBy(*partition_columns, *self.order)
        return df

    def _subfolders(self, name: str, prefix: str) -> list[str]:
        return Folder(self.spark, self.folder.entry(name)).names(prefix)


def publish_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write a report as the latest snapshot at `path` and read it back. Earlier snapshots are retained."""
    table = Table(df.sparkSession, path, dict(df.dtypes))
    return table.read_load(table.append(df))


def read_latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot published at `path`."""
    return spark.read.parquet(latest_snapshot_path(spark, path))


def latest_snapshot_path(spark: SparkSession, path: str) -> str:
    """Return the latest snapshot's directory, or `path` itself if it contains no loads."""
    loads = Table(spark, path, {}).loads()
    return f"{path}/{_LOAD_PREFIX}{loads[-1]}" if loads else path
