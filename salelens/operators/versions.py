"""Deduplicate the sales log, which stores every ingested version of a sale, and summarize its version history."""

import math
from collections.abc import Collection

from pyspark.sql import DataFrame

from salelens.functions.dates import SOLD_MONTH, utc_date, utc_midnight
from salelens.functions.syntax import array
from salelens.operators.frames import aggregate, union_all
from salelens.operators.key_filter import SaleFilter
from salelens.operators.skew import split_hot_keys, with_lag, with_bucketed_lag
from salelens.schemas import ITEM_KEY, SALE_KEY, SALES

# Versions are ranked by these columns, descending. All non-key columns are included, so ties never depend on row order.
_PRIMARY_ORDER_COLUMNS = (
    "_ingested_at",
    "_snapshot_date",
    "price",
    "ref_base_price",
    "ref_predicted_price",
)
PRECEDENCE = (
    *_PRIMARY_ORDER_COLUMNS,
    *(column for column in SALES if column not in (*_PRIMARY_ORDER_COLUMNS, *SALE_KEY)),
)

# The sale key with its most selective column first, which makes sorting by it cheaper.
SALE_GROUPING_KEY = ("id", "paint_index", "market_hash_name")

# HyperLogLog with 2^16 registers: a standard error of 0.4%.
_SKETCH_BITS = 16

_MERGED_ROWS_PER_TASK = 250_000


def required_precedence_columns(columns: Collection[str]) -> tuple[str, ...]:
    """Return the shortest prefix of `PRECEDENCE` that determines the given columns, so the rest can be pruned."""
    return PRECEDENCE[
        : 1
        + max(
            (PRECEDENCE.index(name) for name in columns if name not in SALE_KEY),
            default=0,
        )
    ]


def version_struct(columns: Collection[str]) -> str:
    """Build a struct expression that contains the given non-key columns and sorts highest for the current version."""
    return f"struct({', '.join(required_precedence_columns(columns))})"


def unpack_version(columns: Collection[str], version: str = "version") -> list[str]:
    """Return expressions that select the given columns from the sale key and a `version_struct`."""
    return [name if name in SALE_KEY else f"{version}.{name}" for name in columns]


def current_sales(
    versions: DataFrame, columns: Collection[str] = tuple(SALES)
) -> DataFrame:
    """Return the given columns from the latest version of each sale. Also supports streaming DataFrames.

    Filter on values only after deduplicating, or a superseded version can reappear. Map-side aggregation runs before
    the single shuffle, so a sale with many versions causes no skew.
    """
    latest = aggregate(
        versions, SALE_GROUPING_KEY, f"max({version_struct(columns)}) AS version"
    )
    return latest.selectExpr(*unpack_version(columns))


def merged_sales(
    versions: DataFrame, is_existing: str, columns: Collection[str]
) -> DataFrame:
    """Return the current sales with their merge `action`. The `is_existing` predicate identifies pre-merge rows.

    Deduplication sorts each task's rows, so the log is counted and repartitioned by sale key to bound partition size.
    Only hot keys are pre-aggregated before the shuffle, so that no single sale overloads a task.
    """
    packed = versions.selectExpr(
        *SALE_GROUPING_KEY,
        f"{version_struct(columns)} AS version",
        f"IF({is_existing}, _ingested_at, NULL) AS stored_at",
    )
    subsets, n_partitions = [packed], math.ceil(
        versions.count() / _MERGED_ROWS_PER_TASK
    )
    if n_partitions > 1:
        regular_rows, hot_rows = split_hot_keys(packed, SALE_GROUPING_KEY)
        subsets = [
            regular_rows.repartition(
                max(n_partitions, packed.sparkSession.sparkContext.defaultParallelism),
                *SALE_GROUPING_KEY,
            ),
            hot_rows,
        ]
    latest = union_all(
        aggregate(
            subset,
            SALE_GROUPING_KEY,
            "max(version) AS version",
            "max(stored_at) AS stored_at",
        )
        for subset in subsets
        if subset is not None
    )
    action_cases = "CASE WHEN stored_at IS NULL THEN 'inserted' WHEN version._ingested_at > stored_at THEN 'updated'"
    return latest.selectExpr(
        *unpack_version(columns), f"{action_cases} ELSE 'kept' END AS action"
    )


def current_sales_for_keys(
    versions: DataFrame, key_filter: SaleFilter, columns: Collection[str]
) -> DataFrame:
    """Return `current_sales` for matching keys without shuffling the rest. `columns` must include the sale key."""
    return key_filter.exactly(current_sales(key_filter.roughly(versions), columns))


def sales_as_of(
    versions: DataFrame, timestamp_expr: str, columns: Collection[str] = tuple(SALES)
) -> DataFrame:
    """Return `current_sales` using only versions ingested strictly before the SQL expression `timestamp_expr`."""
    return current_sales(versions.filter(f"_ingested_at < {timestamp_expr}"), columns)


def month_end_totals(versions: DataFrame) -> DataFrame:
    """Compute `sales_as_of` totals at the end of every month with a load, in a single pass over the log.

    A sale's last version in a month stays current until the next month in which it is ingested again. Sales are first
    aggregated by that validity interval, so only a few aggregate rows are exploded over the month ends they cover.
    """
    month_end = utc_midnight(
        f"add_months(trunc({utc_date('_ingested_at')}, 'MONTH'), 1)"
    )
    version = version_struct(["price", "ref_base_price", "sold_at"])
    packed = versions.selectExpr(
        *SALE_GROUPING_KEY,
        f"unix_seconds({month_end}) AS since",
        f"{version} AS version",
    )
    month_ends = array(
        f"{row.since}L" for row in packed.select("since").distinct().collect()
    )

    def build_intervals(subset: DataFrame) -> DataFrame:
        return aggregate(
            subset, [*SALE_GROUPING_KEY, "since"], "max(version) AS version"
        ).selectExpr(
            "since",
            f"lead(since) OVER (PARTITION BY {', '.join(SALE_GROUPING_KEY)} ORDER BY since) AS until",
            "version",
        )

    interval_totals = aggregate(
        union_all(
            build_intervals(subset)
            for subset in split_hot_keys(packed, SALE_GROUPING_KEY)
            if subset is not None
        ),
        ["since", "until"],
        "count(*) AS n",
        "sum(version.price) AS price_sum",
        "sum(version.ref_base_price) AS base_price_sum",
        "max(version.sold_at) AS last_sold_at",
    )
    covered_months = f"filter(CAST({month_ends} AS ARRAY<BIGINT>), at -> at >= since AND (until IS NULL OR at < until))"
    return aggregate(
        interval_totals.selectExpr("*", f"explode({covered_months}) AS month_end"),
        ["timestamp_seconds(month_end) AS as_of"],
        "sum(n) AS n_sales",
        "sum(price_sum) AS price_sum",
        "sum(base_price_sum) AS base_price_sum",
        "max(last_sold_at) AS last_sold_at",
        "sum(IF(until IS NULL, 0, n)) AS n_superseded",
    )


def version_churn(versions: DataFrame) -> DataFrame:
    """Count new, corrected, reappraised and replayed versions per run, and measure the arrival lag of new sales."""
    packed = versions.selectExpr(
        *SALE_GROUPING_KEY, "_ingested_at", f"{version_struct(['sold_at'])} AS version"
    )

    def deduplicate(subset: DataFrame) -> DataFrame:
        return aggregate(
            subset, [*SALE_GROUPING_KEY, "_ingested_at"], "max(version) AS version"
        )

    regular_rows, hot_rows = split_hot_keys(packed, SALE_GROUPING_KEY)
    history = with_lag(
        deduplicate(regular_rows), SALE_GROUPING_KEY, "_ingested_at", "version"
    )
    if hot_rows is not None:
        history = history.unionByName(
            with_bucketed_lag(
                deduplicate(hot_rows), SALE_GROUPING_KEY, "_ingested_at", "version"
            )
        )

    def any_changed(*columns: str) -> str:
        return " OR ".join(
            f"version.{column} != previous.{column}" for column in columns
        )

    changes = history.selectExpr(
        "version._snapshot_date",
        f"""CASE
            WHEN previous IS NULL THEN 'new'
            WHEN {any_changed("price", "sold_at")} THEN 'corrected'
            WHEN {any_changed("ref_base_price", "ref_predicted_price")} THEN 'reappraised'
            ELSE 'replayed'
        END AS change""",
        f"IF(previous IS NULL, datediff(version._snapshot_date, {utc_date('version.sold_at')}), NULL) AS lag_days",
    )
    return aggregate(
        changes,
        ["_snapshot_date"],
        "count(*) AS n_versions",
        *(
            f"count_if(change = '{kind}') AS n_{kind}"
            for kind in ("new", "corrected", "reappraised", "replayed")
        ),
        "avg(lag_days) AS mean_lag_days",
        "max(lag_days) AS max_lag_days",
    )


def estimate_cardinalities(versions: DataFrame) -> DataFrame:
    """Estimate distinct sales, items and patterns per sale month. Month 0 merges the sketches for the whole log."""
    metric_keys = {
        "n_sales": SALE_KEY,
        "n_items": ITEM_KEY,
        "n_patterns": ("def_index", "paint_index", "paint_seed"),
    }
    hashes = versions.selectExpr(
        f"{SOLD_MONTH} AS sold_month",
        *(f"xxhash64({', '.join(key)}) AS {name}" for name, key in metric_keys.items()),
    )
    monthly_sketches = aggregate(
        hashes,
        ["sold_month"],
        "count(*) AS n_rows",
        *(f"hll_sketch_agg({name}, {_SKETCH_BITS}) AS {name}" for name in metric_keys),
    )
    overall_sketches = monthly_sketches.selectExpr(
        "0 AS sold_month",
        "coalesce(sum(n_rows), 0) AS n_rows",
        *(f"hll_union_agg({name}) AS {name}" for name in metric_keys),
    )
    return monthly_sketches.unionByName(overall_sketches).selectExpr(
        "sold_month",
        "n_rows",
        *(f"hll_sketch_estimate({name}) AS {name}" for name in metric_keys),
    )
