"""DataFrame helpers shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salelens.functions.syntax import array, struct
from salelens.schemas import Schema, to_ddl
from salelens.sources.scratch import materialize

BROADCAST_LIMIT_BYTES = 64 * 2**20


def alias_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Format each entry as `expression AS name`."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def aggregate(rows: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Apply `groupBy(keys).agg(...)` with the keys and aggregates given as SQL expressions."""
    return rows.groupBy(*map(F.expr, keys)).agg(*map(F.expr, aggregates))


def collect_aggregates(rows: DataFrame, *aggregates: str) -> Row:
    """Compute global aggregates and collect the single result row."""
    return rows.selectExpr(*aggregates).collect()[0]


def with_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Apply `withColumns` with the columns given as SQL expressions."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def with_column_evaluated_once(
    rows: DataFrame, name: str, expression: str
) -> DataFrame:
    """Add an expensive column via a generator, so that Spark does not inline its expression into each filter on it."""
    return rows.selectExpr("*", f"explode(array({expression})) AS {name}")


def stack_expr(row_exprs: Iterable[Mapping[str, str]]) -> str:
    """Build a SQL generator that expands each row into one row per mapping of output columns to expressions."""
    return f"inline({array(map(struct, row_exprs))})"


def unpivot_categoricals(
    rows: DataFrame, features: Sequence[str], *keep_columns: str
) -> DataFrame:
    """Unpivot to one row per input row and categorical feature: `feature`, `level` as a string, and `keep_columns`."""
    return rows.selectExpr(
        stack_expr(
            {"feature": f"'{name}'", "level": f"string({name})"} for name in features
        ),
        *keep_columns,
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few local records, such as model coefficients. Timestamps may be epoch microseconds."""
    struct_type = StructType.fromDDL(to_ddl(schema))
    row_dicts = [dict(zip(schema, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether the rows fit within the broadcast limit, using their JSON size as a conservative estimate."""
    (size_bytes,) = collect_aggregates(
        rows, "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    )
    return size_bytes <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it fits within the broadcast limit.

    Larger inputs fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    rows = materialize(rows)
    return F.broadcast(rows) if is_broadcastable(rows) else rows
