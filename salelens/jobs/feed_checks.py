"""Jobs that monitor the feed and archive its raw records."""

from pyspark.sql import DataFrame

from salelens.concurrency import run_concurrently
from salelens.jobs.ledger import process_new_responses
from salelens.operators import feed, feed_audit
from salelens.operators.frames import aggregate
from salelens.sources.table import publish_snapshot
from salelens.sources.warehouse import Warehouse, archive_shard


class SchemaDriftError(RuntimeError):
    """Raised when the feed no longer matches the expected schema."""


def report_drift(responses: DataFrame, report_folder: str) -> DataFrame:
    """Write the feed's schema drift report and return it."""
    return publish_snapshot(
        feed_audit.drift_report(responses), f"{report_folder}/schema_drift"
    )


def check_drift(responses: DataFrame, report_folder: str) -> None:
    """Write the feed's schema drift report and fail if any drift is detected."""
    findings = sorted(report_drift(responses, report_folder).collect())
    if findings:
        raise SchemaDriftError(
            "; ".join(
                f"{row.path} {row.code} in {row.n_records} records" for row in findings
            )
        )


def archive_responses(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Archive new records and return the archive's item name, response and record counts per slug."""
    archive = warehouse.written_by("feed").archive
    process_new_responses(
        responses,
        warehouse.path("ledgers/archive"),
        lambda batch, load: archive.append(feed.archive_records(batch), load),
    )
    counts_by_name = aggregate(
        archive.read(),
        ["slug", "market_hash_name"],
        "count_if(pos = 0) AS firsts",
        "count(*) AS n",
    )
    return aggregate(
        counts_by_name,
        ["slug"],
        "count(*) AS n_names",
        "sum(firsts) AS n_responses",
        "sum(n) AS n_records",
    )


def read_archive(warehouse: Warehouse, slug: str) -> DataFrame:
    """Return the archived records for a slug, scanning only its shard."""
    return warehouse.spark.sql(
        f"""SELECT market_hash_name, response_id, pos, record
        FROM {{archive}} WHERE shard = {archive_shard(":slug")} AND slug = :slug""",
        args={"slug": slug},
        archive=warehouse.archive.read(),
    )


def probe_feed(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Archive raw records, and write and return a summary of each response's history depth and prices."""
    _, summaries = run_concurrently(
        warehouse.spark,
        [
            lambda: archive_responses(responses, warehouse),
            lambda: publish_snapshot(
                feed_audit.response_summaries(responses),
                warehouse.path("reports/probe"),
            ),
        ],
    )
    return summaries
