"""Streaming jobs that ingest sale versions from the landing zone. Versions may be duplicated or out of order."""

from pyspark.sql import DataFrame

from salelens.functions.dates import utc_date
from salelens.functions.prices import OUTLIER_RATIO_THRESHOLD
from salelens.operators.features import (
    build_features,
    build_feature_changes,
    source_columns,
)
from salelens.operators.frames import aggregate, stack_expr
from salelens.operators.versions import (
    SALE_GROUPING_KEY,
    current_sales,
    required_precedence_columns,
    version_struct,
)
from salelens.schemas import FEATURES, SALES, TARGETS, Schema
from salelens.sources.feature_table import FEATURE_ROWS
from salelens.sources.scratch import materialize
from salelens.sources.table import WriteDistribution, Table
from salelens.sources.warehouse import Warehouse
from salelens.streaming.landing import LandingZone, run_available_now, running

# State holds one row per sale, so store it on disk in RocksDB and checkpoint only the changelog.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_DAY_KEY = ("sold_date", "wear_name")
_STATE_COLUMNS = required_precedence_columns(source_columns(["sold_at", "wear_name"]))
_STATE_VERSION_SCHEMA: Schema = {
    name: SALES[name] for name in (*SALE_GROUPING_KEY, *_STATE_COLUMNS)
}

# Sum targets as decimals so that retracting a sale cancels its contribution exactly.
_EXACT_DECIMAL_TYPE = "DECIMAL(18, 15)"
_DAILY_SUMS_SCHEMA: Schema = {
    "sold_date": "DATE",
    "wear_name": "STRING",
    "n": "BIGINT",
    "price_sum": "BIGINT",
    **dict.fromkeys(TARGETS, "DECIMAL(38, 15)"),
}


def stream_features(
    landing: LandingZone,
    warehouse: Warehouse,
    threshold: float = OUTLIER_RATIO_THRESHOLD,
    state_partitions: int | None = None,
) -> DataFrame:
    """Incrementally update the feature table from sale versions in the landing zone and return it.

    The latest version of each sale is held in streaming state, so a batch processes only its own rows, and a
    late-arriving older version cannot overwrite a row or restore a deleted one. The number of state partitions is
    fixed by the first run.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch must be re-executed to rebuild the state, which writes the same changes a second time.
        warehouse.features.apply(build_feature_changes(batch_df, threshold))

    latest_df = current_sales(landing.stream(SALES), source_columns(FEATURE_ROWS))
    settings = _state_settings(state_partitions)
    run_available_now(
        latest_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        warehouse,
        "features",
        settings,
    )
    return warehouse.features.read().select(*FEATURES)


def stream_daily_premium(
    landing: LandingZone,
    warehouse: Warehouse,
    threshold: float = OUTLIER_RATIO_THRESHOLD,
    state_partitions: int | None = None,
) -> DataFrame:
    """Incrementally update and return volume and premium per day and wear bucket from landed sale versions.

    The first query deduplicates each batch to one row per sale to avoid hot keys. The second holds those rows in keyed
    state, adds newly current versions to the stored sums, and retracts the versions they supersede, so a batch
    processes only its own rows. Both queries key their writes by batch ID, which makes replays idempotent.
    """
    spark = warehouse.spark
    deduplicated_table = Table(
        spark,
        warehouse.path("daily_premium/reduced"),
        _STATE_VERSION_SCHEMA,
        placement=WriteDistribution.GATHERED,
    )
    sums_table = Table(spark, warehouse.path("daily_premium/sums"), _DAILY_SUMS_SCHEMA)

    def update_sums(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch must be executed to rebuild the state, even if its sums are already stored.
        deltas_df = materialize(
            _sum_by_day(_compute_signed_deltas(batch_df, threshold))
        )
        sums_table.append(
            _sum_by_day(
                deltas_df.unionByName(sums_table.read_load(batch_id - 1))
            ).filter("n > 0"),
            batch_id,
        )

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_table.append(
            current_sales(batch_df, _STATE_VERSION_SCHEMA), batch_id
        )
        sums_query.processAllAvailable()

    # The source directory must exist before the stream starts.
    deduplicated_table.folder.touch("_created")
    changes_df = _track_version_changes(
        LandingZone(spark, deduplicated_table.path).stream(_STATE_VERSION_SCHEMA)
    )
    sums_writer = (
        changes_df.writeStream.outputMode("update")
        .foreachBatch(update_sums)
        .trigger(processingTime="100 milliseconds")
    )
    with running(
        sums_writer, warehouse, "daily_premium_sums", _state_settings(state_partitions)
    ) as sums_query:
        run_available_now(
            landing.stream(_STATE_VERSION_SCHEMA).writeStream.foreachBatch(
                deduplicate_batch
            ),
            warehouse,
            "daily_premium",
        )
        sums_query.processAllAvailable()
    multiplier_exprs = (
        f"exp(double({target}) / n) AS {target.replace('target', 'multiplier')}"
        for target in TARGETS
    )
    return sums_table.read_newest().selectExpr(
        *_DAY_KEY, "n", "price_sum", *multiplier_exprs
    )


def _state_settings(num_partitions: int | None) -> dict[str, str]:
    return _ROCKSDB_STATE_SETTINGS | (
        {"spark.sql.shuffle.partitions": str(num_partitions)} if num_partitions else {}
    )


def _track_version_changes(versions_df: DataFrame) -> DataFrame:
    """Return the `new` and `old` version of each sale whose current version changed in this batch.

    `old` is null for a new sale. A sale's state has one entry per batch that contained it. In a streaming query,
    `current_timestamp()` returns the batch timestamp.
    """
    entry_expr = f"struct({version_struct(_STATE_COLUMNS)} AS version, current_timestamp() AS batch_time) AS entry"
    history_df = aggregate(
        versions_df.selectExpr(*SALE_GROUPING_KEY, entry_expr),
        SALE_GROUPING_KEY,
        "collect_list(entry) AS entries",
    )
    version_pairs_df = history_df.selectExpr(
        "entries", "current_timestamp() AS this_batch"
    ).selectExpr(
        "array_max(entries.version) AS new",
        "array_max(filter(entries, entry -> entry.batch_time != this_batch).version) AS old",
    )
    return version_pairs_df.filter("new IS DISTINCT FROM old")


def _compute_signed_deltas(changes_df: DataFrame, threshold: float) -> DataFrame:
    signed_df = changes_df.selectExpr(
        stack_expr([{"sign": "1", "version": "new"}, {"sign": "-1", "version": "old"}])
    )
    columns = ("sign", "sold_at", "wear_name", "price", *TARGETS)
    return build_features(
        signed_df.selectExpr("sign", "version.*"), columns, threshold
    ).selectExpr(
        f"{utc_date('sold_at')} AS sold_date",
        "wear_name",
        "sign AS n",
        "sign * price AS price_sum",
        *(
            f"CAST(sign * {target} AS {_EXACT_DECIMAL_TYPE}) AS {target}"
            for target in TARGETS
        ),
    )


def _sum_by_day(df: DataFrame) -> DataFrame:
    sum_exprs = (
        f"sum({name}) AS {name}" for name in _DAILY_SUMS_SCHEMA if name not in _DAY_KEY
    )
    return aggregate(df, _DAY_KEY, *sum_exprs)
