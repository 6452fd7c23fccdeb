"""Input readers. All use explicit schemas instead of schema inference."""

from pyspark.sql import DataFrame, SparkSession

from salelens import schemas
from salelens.functions.dates import SOLD_MONTH
from salelens.sources.feature_table import FeatureTable
from salelens.sources.table import latest_snapshot_path


def read_with_schema(
    spark: SparkSession, path: str, schema: schemas.Schema, file_format: str = "parquet"
) -> DataFrame:
    """Read exactly the columns in `schema` from a file, a directory or a partitioned table."""
    df = (
        spark.read.format(file_format)
        .schema(schemas.to_ddl(schema))
        .option("mode", "FAILFAST")
        .load(path)
    )
    partition_columns = [column for column in df.columns if column not in schema]
    return df.drop(*partition_columns) if partition_columns else df


def read_sale_versions(
    spark: SparkSession,
    path: str,
    first_month: int | None = None,
    last_month: int | None = None,
) -> DataFrame:
    """Read the sales log, which has one row per ingested version of a sale.

    `first_month` and `last_month` (e.g. 202603) prune the partitions of a stored table. On a compacted table, this
    returns the current sales for those months. Otherwise, a sale that a correction moved out of the range reappears
    as its stale version.
    """
    versions_df = spark.read.schema(schemas.to_ddl(schemas.SALES)).parquet(path)
    return filter_month_range(versions_df, first_month, last_month).selectExpr(
        *schemas.SALES
    )


def filter_month_range(
    sales_df: DataFrame, first_month: int | None, last_month: int | None
) -> DataFrame:
    """Filter sales to an inclusive month range with optional bounds, using the partition column if present."""
    month_expr = "sold_month" if "sold_month" in sales_df.columns else SOLD_MONTH
    for operator, bound in ((">=", first_month), ("<=", last_month)):
        if bound is not None:
            sales_df = sales_df.filter(f"{month_expr} {operator} {bound:d}")
    return sales_df


def read_sales_or_features(
    spark: SparkSession,
    path: str,
    first_month: int | None = None,
    last_month: int | None = None,
) -> DataFrame:
    """Read `path` as a feature table if it contains one, otherwise as the sales log."""
    table = FeatureTable(spark, path)
    if table.exists():
        return filter_month_range(table.read(), first_month, last_month)
    return read_sale_versions(spark, path, first_month, last_month)


def read_pattern_tiers(spark: SparkSession, path: str) -> DataFrame:
    """Read the full history of the collectors' pattern tier lookup table."""
    return read_with_schema(spark, path, schemas.PATTERN_TIERS)


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read the daily snapshots of active listings."""
    return read_with_schema(spark, path, schemas.LISTINGS)


def read_saved_models(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of the linear model store."""
    return read_with_schema(
        spark, latest_snapshot_path(spark, path), schemas.SAVED_MODELS
    )


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read raw feed responses as JSON Lines if the path ends in .json or .jsonl, otherwise as Parquet."""
    file_format = (
        "json" if path.rstrip("/").endswith((".json", ".jsonl")) else "parquet"
    )
    responses_df = read_with_schema(spark, path, schemas.RESPONSES, file_format)
    parallelism = spark.sparkContext.defaultParallelism
    # Validating a response body costs far more than shuffling it, so repartition small inputs to use all cores.
    if responses_df.rdd.getNumPartitions() < parallelism:
        return responses_df.repartition(parallelism, "response_id")
    return responses_df


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Read watchlist (file_name, content) rows from a path ending in .parquet, otherwise from a YAML directory."""
    if path.rstrip("/").endswith(".parquet"):
        return read_with_schema(spark, path, schemas.WATCHLIST_FILES)
    files_df = spark.read.text(path, wholetext=True, pathGlobFilter="*.yaml")
    return files_df.selectExpr("_metadata.file_name AS file_name", "value AS content")
