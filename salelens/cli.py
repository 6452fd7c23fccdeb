"""CLI with one subcommand per job. Options are derived from the job's signature and help text from its docstring."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

import salelens
from salelens.jobs import (
    features,
    feed_checks,
    ingest,
    reports,
    scoring,
    tables,
    training,
)
from salelens.models.registry import ModelRegistry
from salelens.models.trees import TreeSettings
from salelens.operators.splits import TemporalLeakError
from salelens.plans import catalogue
from salelens.plans.inputs import Inputs
from salelens.schemas import TARGETS
from salelens.session import build_session
from salelens.sources import readers
from salelens.sources.warehouse import Warehouse
from salelens.streaming import responses as response_streams
from salelens.streaming import versions as version_streams
from salelens.streaming.landing import LandingZone

COMMANDS: Mapping[str, Callable] = {
    "plan-requests": ingest.plan_requests,
    "daily-ingest": ingest.daily_ingest,
    "upsert-sales": ingest.upsert_sales,
    "quarantine": ingest.quarantine_responses,
    "replay-quarantine": ingest.replay_quarantine,
    "check-drift": feed_checks.check_drift,
    "archive": feed_checks.archive_responses,
    "read-archive": feed_checks.read_archive,
    "probe-feed": feed_checks.probe_feed,
    "backfill-sales": tables.backfill_sales,
    "compact-sales": tables.compact_sales,
    "read-months": tables.sales_in_months,
    "append-listings": tables.append_listings,
    "sql": tables.query_sales,
    "build-features": features.write_features,
    "refresh-features": features.refresh_features,
    "compact-features": features.compact_features,
    "profile-targets": reports.profile_targets,
    "profile-features": reports.profile_features,
    "train-and-compare": training.train_and_compare,
    "weekly-retrain": training.weekly_retrain,
    "train-listing-model": training.train_listing_model,
    "select-inputs": training.select_inputs,
    "tier-lift": training.measure_tier_lift,
    "score-sales": scoring.score_sales,
    "score-sales-with-trees": scoring.score_sales_with_trees,
    "score-listings": scoring.score_listings,
    "score-listings-with-trees": scoring.score_listings_with_trees,
    "explain-premiums": scoring.explain_premiums,
    "add-challengers": scoring.add_challengers,
    "promote-models": scoring.promote_models,
    "stream-ingest": response_streams.stream_ingest,
    "stream-drift": response_streams.stream_drift,
    "stream-scores": response_streams.stream_scores,
    "stream-features": version_streams.stream_features,
    "stream-daily-premium": version_streams.stream_daily_premium,
    "query": catalogue.run_query,
}


class CliOption(NamedTuple):
    """CLI option for a job parameter. `open` converts a path to the object the job expects."""

    flag: str
    help: str
    open: Callable[..., Any] | None = None
    type: Callable[[str], Any] = str
    nargs: str | None = None
    choices: Sequence[str] | None = None


def _parse_tree_settings(text: str) -> TreeSettings:
    return TreeSettings(**json.loads(text))


OPTIONS = {
    "watchlist_files": CliOption(
        "--watchlist",
        "folder of YAML batch files, or a .parquet table",
        readers.read_watchlist,
    ),
    "responses": CliOption(
        "--responses",
        "landed responses: Parquet, or a .json or .jsonl path",
        readers.read_responses,
    ),
    "versions": CliOption(
        "--sales",
        "sales log: Parquet, such as WAREHOUSE/sales",
        readers.read_sale_versions,
    ),
    "sales": CliOption(
        "--sales",
        "WAREHOUSE/features, which is faster, or a sales log",
        readers.read_sales_or_features,
    ),
    "tier_entries": CliOption(
        "--tiers", "collectors' grades of patterns: Parquet", readers.read_pattern_tiers
    ),
    "listings": CliOption(
        "--listings", "listing snapshots: Parquet", readers.read_listings
    ),
    "store": CliOption(
        "--models", "store of linear models: Parquet", readers.read_saved_models
    ),
    "landing": CliOption(
        "--landing", "folder in which Parquet files land", LandingZone
    ),
    "warehouse": CliOption("--warehouse", "folder of the maintained tables", Warehouse),
    "registry": CliOption(
        "--registry", "folder of the trained tree models", ModelRegistry
    ),
    "model_folder": CliOption("--model", "folder of the trees that price listings"),
    "report_folder": CliOption("--reports", "folder that the report tables go to"),
    "run_dates": CliOption(
        "--run-dates", "days to run, as YYYY-MM-DD", type=date.fromisoformat, nargs="+"
    ),
    "first_month": CliOption(
        "--first-month", "first sale month to read, as YYYYMM", type=int
    ),
    "last_month": CliOption(
        "--last-month", "last sale month to read, as YYYYMM", type=int
    ),
    "target": CliOption("--target", "one of: %(choices)s", choices=TARGETS),
    "settings": CliOption(
        "--settings",
        'tree settings as JSON, such as {"depth": 6}',
        type=_parse_tree_settings,
    ),
    "threshold": CliOption(
        "--threshold", "sales with a higher price ratio are cut", type=float
    ),
    "trials": CliOption("--trials", "settings to try per target", type=int),
    "max_rounds": CliOption("--max-rounds", "limit on boosting rounds", type=int),
    "seed": CliOption("--seed", "random seed", type=int),
    "load": CliOption(
        "--load", "number of this load; one that is already stored is skipped", type=int
    ),
    "state_partitions": CliOption(
        "--state-partitions", "partitions of the streaming state", type=int
    ),
    "slug": CliOption("--slug", "item name in lower case, with _ for spaces"),
    "sql": CliOption("--text", "SQL text"),
    "sql_file": CliOption("--file", "file with the SQL text"),
    "inputs": CliOption("--data", "data folder with the input tables", Inputs),
    "query": CliOption(
        "--name", "one of: %(choices)s", choices=tuple(catalogue.QUERIES)
    ),
}
_SALES_OPTIONS = {"versions", "sales"}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(prog="salelens", description=salelens.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    for name, parameter in parameters.items():
        if option := OPTIONS.get(name):
            has_numeric_default = isinstance(parameter.default, int | float)
            parser.add_argument(
                option.flag,
                dest=name,
                metavar=option.flag.removeprefix("--").upper(),
                help=(
                    f"{option.help} (default: {parameter.default})"
                    if has_numeric_default
                    else option.help
                ),
                type=option.type,
                nargs=option.nargs,
                choices=option.choices,
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
            )
    if "report_folder" in parameters and _SALES_OPTIONS & parameters.keys():
        parser.add_argument(
            "--months",
            type=int,
            nargs=2,
            metavar="YYYYMM",
            help="first and last sale month to read",
        )
    if "landing" in parameters:
        parser.add_argument(
            "--files-per-batch",
            type=int,
            metavar="FILES",
            help="limit on the files in one batch",
        )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print; 0 saves the work",
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print the first rows of its result. Return exit code 1 if a data quality check fails."""
    args = vars(build_parser().parse_args(argv))
    job = COMMANDS[args.pop("command")]
    rows_to_show = args.pop("show")
    files_per_batch = args.pop("files_per_batch", None)
    months = args.pop("months", None) or ()
    logging.basicConfig(format="%(message)s")
    logging.getLogger("salelens").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session()
    resolved_args = {
        name: OPTIONS[name].open(
            spark, path, *(months if name in _SALES_OPTIONS else ())
        )
        for name, path in args.items()
        if OPTIONS[name].open
    }
    if files_per_batch:
        resolved_args["landing"] = replace(
            resolved_args["landing"], files_per_batch=files_per_batch
        )
    try:
        result = job(**(args | resolved_args))
    except (feed_checks.SchemaDriftError, TemporalLeakError) as exc:
        print(f"{type(exc).__name__}: {exc}", file=sys.stderr)
        return 1
    if rows_to_show and isinstance(result, DataFrame):
        result.show(rows_to_show, truncate=False)
    return 0
