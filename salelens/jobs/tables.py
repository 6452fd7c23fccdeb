"""Jobs that load, compact and query the sales and listings tables."""

import logging
from dataclasses import replace
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from salelens.functions.dates import SOLD_MONTH, month_key
from salelens.functions.items import sticker_count
from salelens.operators.features import build_select_exprs
from salelens.operators.frames import aggregate, collect_aggregates
from salelens.operators.listings import with_defaults
from salelens.operators.versions import SALE_GROUPING_KEY, current_sales
from salelens.schemas import LISTINGS, SALES
from salelens.sources.readers import filter_month_range
from salelens.sources.scratch import materialize
from salelens.sources.table import WriteDistribution, publish_snapshot
from salelens.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

SALES_VIEW = "sales"
PREVIEW_ROWS = 5

# A backfill load ID is the run month followed by a six-digit backfill sequence number.
_MAX_BACKFILLS = 1_000_000
_COMPACTION = "compaction"

EXPLORATION_COLUMNS = (
    "id",
    "sold_at",
    "price",
    "ref_base_price",
    "ref_predicted_price",
    "market_hash_name",
    "wear_name",
    "is_stattrak",
    "is_souvenir",
    "float_value",
    "n_stickers",
    "_snapshot_date",
)
EXPLORATION_SQL = (
    f"SELECT {', '.join(build_select_exprs(EXPLORATION_COLUMNS))} FROM {SALES_VIEW}"
)


def backfill_sales(versions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append a sales log to the sales table, one load per run month, and return table statistics per sale month.

    For months that were already backfilled, only the missing rows are appended, as a new load. A backfill can
    therefore be rerun after a failure or with late-arriving rows without losing or duplicating data.
    """
    sales_table = warehouse.written_by("backfill").sales
    run_month = month_key("_snapshot_date")
    previous_loads = sales_table.loads()
    if previous_loads:
        (months,) = collect_aggregates(versions, f"collect_set({run_month})")
        existing_rows = sales_table.read().filter(
            F.col("load").isin(
                [load for load in previous_loads if load // _MAX_BACKFILLS in months]
            )
        )
        versions = sales_table.conformed(versions).exceptAll(
            existing_rows.select(*SALES)
        )
    backfill_number = 1 + max(
        (load % _MAX_BACKFILLS for load in previous_loads), default=0
    )
    sales_table.append_loads(
        versions, f"({run_month}) * {_MAX_BACKFILLS}L + {backfill_number}"
    )
    stored_sales = sales_table.read()
    load_stats = aggregate(
        stored_sales,
        ["sold_month", "source", "load"],
        "count(*) AS n",
        "sum(price) AS price_sum",
        "min(sold_at) AS first",
        "max(sold_at) AS last",
    )
    distinct_sales = (
        stored_sales.select("sold_month", *SALE_GROUPING_KEY)
        .distinct()
        .selectExpr("sold_month", "true AS is_sale")
    )
    return aggregate(
        load_stats.unionByName(distinct_sales, allowMissingColumns=True),
        ["sold_month"],
        "sum(n) AS n_rows",
        "count(load) AS n_loads",
        "count(is_sale) AS n_sales",
        "sum(price_sum) AS price_sum",
        "min(first) AS first_sold_at",
        "max(last) AS last_sold_at",
    )


def compact_sales(versions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the current version of each sale to a new warehouse, and return compaction statistics per month.

    The source table is not modified. Pause ingestion while this runs, then swap in the new `sales` folder.
    """
    compacted_table = replace(
        warehouse.written_by(_COMPACTION).sales, placement=WriteDistribution.CLUSTERED
    )
    if any(table.loads() for table in compacted_table.sources()):
        raise FileExistsError(
            f"{compacted_table.path} already holds sales; compact into a new warehouse."
        )
    compacted_table.append(current_sales(versions))
    before = versions.selectExpr(f"{SOLD_MONTH} AS sold_month", "false AS is_kept")
    after = compacted_table.read().selectExpr(
        "sold_month",
        "true AS is_kept",
        "price",
        f"{sticker_count('stickers.slot')} AS n_stickers",
        "_ingested_at",
    )
    return aggregate(
        before.unionByName(after, allowMissingColumns=True),
        ["sold_month"],
        "count_if(NOT is_kept) AS rows_before",
        "count_if(is_kept) AS rows_after",
        "coalesce(sum(price), 0) AS price_sum",
        "coalesce(sum(n_stickers), 0) AS n_stickers",
        "max(_ingested_at) AS last_ingested_at",
    )


def sales_in_months(
    warehouse: Warehouse, first_month: int | None = None, last_month: int | None = None
) -> DataFrame:
    """Return the current sales in a month range, such as 202603 to 202605, using partition pruning.

    The sales table must be compacted; otherwise a sale's current version could be in any month partition.
    """
    if any(
        table.loads()
        for table in warehouse.sales.sources()
        if table.source != _COMPACTION
    ):
        raise ValueError(
            f"{warehouse.sales.path} has loads that are not compacted; run compact-sales first."
        )
    return filter_month_range(warehouse.sales.read(), first_month, last_month).select(
        *SALES, "sold_month"
    )


def append_listings(
    listings: DataFrame, warehouse: Warehouse, load: int | None = None
) -> DataFrame:
    """Append listing snapshots with column defaults applied, and return the whole table.

    Pass a load ID, such as 20260701 for a daily load, to make the append idempotent.
    """
    table = warehouse.listings
    table.append(with_defaults(listings), load)
    return table.read().select(*LISTINGS, "snapshot_month")


class SqlResult(NamedTuple):
    """A query result with its row count and a preview of the first rows."""

    rows: DataFrame
    n_rows: int
    preview: list[Row]


def query_sales(
    versions: DataFrame,
    sql: str = EXPLORATION_SQL,
    sql_file: str | None = None,
    report_folder: str | None = None,
) -> SqlResult:
    """Run Spark SQL from a string or file against the `sales` view, which contains only current versions.

    The row count and a preview are logged. The result is also written to the report folder, if one is given.
    """
    spark = versions.sparkSession
    current_sales(versions).createOrReplaceTempView(SALES_VIEW)
    try:
        result_df = spark.sql(
            Path(sql_file).read_text(encoding="utf-8") if sql_file else sql
        )
    finally:
        spark.catalog.dropTempView(SALES_VIEW)
    result_df = (
        publish_snapshot(result_df, f"{report_folder}/sql_result")
        if report_folder
        else materialize(result_df)
    )
    result = SqlResult(result_df, result_df.count(), result_df.take(PREVIEW_ROWS))
    _log.info(
        "%d rows, starting with:\n%s",
        result.n_rows,
        "\n".join(map(str, result.preview)),
    )
    return result
