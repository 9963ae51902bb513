"""Command-line interface with one subcommand per job. A failed job exits with a non-zero status."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.analytics.summaries import preview_gold_tables
from larder.errors import LarderError
from larder.functions.dates import resolve_utc_now
from larder.jobs import (
    audit,
    checks,
    compaction,
    daily,
    gold,
    landing,
    recheck,
    remote,
    retraction,
    silver,
)
from larder.plans.catalog import named_queries
from larder.runtime import staged_scan
from larder.session import build_session
from larder.sources.bronze import BronzeFolder
from larder.sources.paged_api import PagedApi
from larder.sources.warehouse import Warehouse
from larder.streaming.ingest import stream_to_silver

log = logging.getLogger("larder")

MAX_DISPLAY_ROWS = 50

_OPTIONS = {
    "--feed": {
        "required": True,
        "help": "the source: a Parquet table of its records, or its URL",
    },
    "--bronze": {"required": True, "help": "bucket or folder of the raw batches"},
    "--warehouse": {"required": True, "help": "folder of the silver and gold tables"},
    "--database": {
        "help": "keep the keyed and summary tables by name in this catalog database"
    },
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the job's UTC clock (default: the present)",
    },
    "--report-date": {"help": "fetch this yyyyMMdd day instead of the last 14 days"},
    "--strict": {
        "action": "store_true",
        "help": "stop on bad input instead of quarantining it",
    },
    "--force": {
        "action": "store_true",
        "help": "fetch years again that are already loaded",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes' (default: catch up)"
    },
    "--load-no": {"type": int, "help": "audit this load again (default: a new one)"},
    "--fail-on-alert": {
        "action": "store_true",
        "help": "fail if a measure raises an alert",
    },
    "--prefix": {
        "required": True,
        "help": "withdraw the batches whose keys start with this",
    },
    "--into": {"required": True, "help": "the new bronze folder"},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
}


def run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the latest records, refresh the keyed table, republish the summaries and check."""
    feed = _read_daily_feed(spark, args)
    bronze = BronzeFolder(spark, args.bronze)
    warehouse = _create_warehouse(spark, args)
    report = daily.run_daily(
        feed, bronze, warehouse, args.now, args.report_date, args.strict
    )
    _show_batches(report)
    run_check(spark, args)


def run_increment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Like daily, but read only the batches that were landed since the last load."""
    feed = _read_daily_feed(spark, args)
    bronze = BronzeFolder(spark, args.bronze)
    warehouse = _create_warehouse(spark, args)
    daily.run_increment(
        feed, bronze, warehouse, args.now, args.report_date, args.strict
    )
    run_check(spark, args)


def run_land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the last 14 days, or one report date, as a raw batch."""
    feed = _read_daily_feed(spark, args)
    bronze = BronzeFolder(spark, args.bronze)
    landing.land_daily(feed, bronze, args.now, args.report_date)


def run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land history as one raw batch per year, skipping the years that are already there."""
    bronze = BronzeFolder(spark, args.bronze)
    if api := _create_api_client(args.feed):
        remote.backfill_from_api(api, bronze, args.now, args.force)
    else:
        landing.backfill(spark.read.parquet(args.feed), bronze, args.now, args.force)


def run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge all raw batches into the keyed table."""
    bronze = BronzeFolder(spark, args.bronze)
    warehouse = _create_warehouse(spark, args)
    _show_batches(silver.refresh(bronze, warehouse, args.strict))


def run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the six summary tables and preview them."""
    warehouse = _create_warehouse(spark, args)
    gold.publish(warehouse.stored_silver(), warehouse, args.now.date())
    _show(preview_gold_tables(warehouse.gold()))


def run_check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the seven quality checks on the keyed table."""
    silver_df = _create_warehouse(spark, args).stored_silver()
    _show(checks.run_checks(silver_df, args.now.date()).orderBy("check_no", "metric"))


def run_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh and publish, then check the tables by name and add the measures to their history."""
    load = partial(silver.refresh, BronzeFolder(spark, args.bronze))
    warehouse = _create_warehouse(spark, args)
    today = args.now.date()
    _show(
        audit.run_audited_load(load, warehouse, today, args.load_no, args.fail_on_alert)
    )


def run_recheck(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch the old recalls that are still stored as open again, from a Parquet feed."""
    feed = spark.read.parquet(args.feed)
    bronze = BronzeFolder(spark, args.bronze)
    report = recheck.recheck_open_recalls(
        feed, bronze, _create_warehouse(spark, args), args.now
    )
    _show(report.groupBy("outcome").count())


def run_retract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Withdraw faulty batches, and restore what the tables would hold without them."""
    bronze = BronzeFolder(spark, args.bronze)
    keys = bronze.listing().select(F.col("object_key").alias("batch_key"))
    faulty_keys = keys.filter(F.col("batch_key").startswith(args.prefix))
    with staged_scan(bronze.scan()) as bronze_df:
        report = retraction.retract(
            faulty_keys, bronze_df, _create_warehouse(spark, args), args.now.date()
        )
    _show(report.groupBy("withdrawn_batch", "action").count())


def run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land all raw batches again in a few large files, in another bronze folder."""
    compaction.compact(BronzeFolder(spark, args.bronze), BronzeFolder(spark, args.into))


def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the raw batches that have not been processed yet into the keyed table."""
    table = stream_to_silver(
        BronzeFolder(spark, args.bronze), _create_warehouse(spark, args)
    )
    if args.every:
        table.keep_current(args.every)
    else:
        table.catch_up()


def run_obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of replaced batches and table versions, for a retention rule to expire."""
    bronze = BronzeFolder(spark, args.bronze)
    warehouse = _create_warehouse(spark, args)
    for path in bronze.obsolete() + warehouse.obsolete():
        print(path)


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables."""
    result = named_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


_DEFAULT_ARGS = dict.fromkeys(["now", "report_date", "database"])
_LANDING_OPTIONS = ("--feed", "--bronze", "--now")
_TABLE_OPTIONS = ("--warehouse", "--database")
_DAILY_OPTIONS = (*_LANDING_OPTIONS, *_TABLE_OPTIONS, "--report-date", "--strict")
_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {
    "daily": (run_daily, _DAILY_OPTIONS),
    "increment": (run_increment, _DAILY_OPTIONS),
    "land": (run_land, [*_LANDING_OPTIONS, "--report-date"]),
    "backfill": (run_backfill, [*_LANDING_OPTIONS, "--force"]),
    "refresh": (run_refresh, ["--bronze", *_TABLE_OPTIONS, "--strict"]),
    "publish": (run_publish, [*_TABLE_OPTIONS, "--now"]),
    "check": (run_check, ["--warehouse", "--now"]),
    "audit": (
        run_audit,
        ["--bronze", *_TABLE_OPTIONS, "--now", "--load-no", "--fail-on-alert"],
    ),
    "recheck": (run_recheck, [*_LANDING_OPTIONS, *_TABLE_OPTIONS]),
    "retract": (run_retract, ["--bronze", *_TABLE_OPTIONS, "--now", "--prefix"]),
    "compact": (run_compact, ["--bronze", "--into"]),
    "stream": (run_stream, ["--bronze", *_TABLE_OPTIONS, "--every"]),
    "obsolete": (run_obsolete, ["--bronze", "--warehouse"]),
    "query": (run_query, ["name", "--data", "--output"]),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv, argparse.Namespace(**_DEFAULT_ARGS))
    args.now = resolve_utc_now(args.now)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        # Fail fast on a malformed date, before starting a session or opening a table.
        landing.resolve_daily_window(args.now, args.report_date)
        args.run(spark or build_session(), args)
    except (LarderError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="larder", description="Product-recall jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _create_api_client(feed: str) -> PagedApi | None:
    is_url = feed.startswith(("http://", "https://"))
    return PagedApi(feed, os.environ.get("LARDER_API_KEY")) if is_url else None


def _read_daily_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if api := _create_api_client(args.feed):
        return remote.fetch_feed(
            spark, api, landing.resolve_daily_window(args.now, args.report_date)
        )
    return spark.read.parquet(args.feed)


def _show_batches(report: silver.LoadReport) -> None:
    _show(report.records_per_batch.orderBy("batch_key", ascending=False))


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=80)
