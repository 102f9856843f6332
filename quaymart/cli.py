"""The command line: `python -m quaymart --help`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from quaymart import catalog
from quaymart.audits.integrity import violations
from quaymart.audits.runs import get_job_states
from quaymart.operators.sets import union_all
from quaymart.plans.catalog_views import refresh_published_views, publish_to_catalog
from quaymart.plans.extraction import LandingArea, run_extraction
from quaymart.plans.mart import Mart
from quaymart.plans.order_archive import add_order_files
from quaymart.plans.publishing import run_sql
from quaymart.plans.refresh import (
    LOADS,
    summarise_batch,
    get_landing_area,
    load_landed,
    refresh,
)
from quaymart.plans.run_log import RunRefused
from quaymart.plans.staging import stage_files
from quaymart.schemas import TABLES
from quaymart.session import build_session
from quaymart.sources.archive import Archive, LiveTables, Source
from quaymart.sources.delimited import COMPRESSIONS
from quaymart.streaming.extracts import MonthlySales, OrderUpsert, PriceHistory
from quaymart.streaming.logs import (
    AddressSessions,
    CountryTraffic,
    HourlyDevices,
    WebLogIngest,
)

STREAMS = {
    "weblog": WebLogIngest,
    "hourly-devices": HourlyDevices,
    "country-traffic": CountryTraffic,
    "sessions": AddressSessions,
    "orders": OrderUpsert,
    "prices": PriceHistory,
    "monthly-sales": MonthlySales,
}


def _build_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.database:
        return LiveTables(spark, args.database)
    archive = Archive(spark, args.archive)
    if args.as_of not in archive.extract_dates(*TABLES):
        raise RunRefused(f"the archive has no extract of {args.as_of}")
    return archive


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def refresh_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract one day and load it into the mart; repeat the command after a failure."""
    source = _build_source(spark, args)
    mart = Mart(spark, args.mart)
    options = {
        "run_time": _utc_now(),
        "order_delta": args.order_delta,
        "compression": args.compression,
    }
    return refresh(source, args.logs, mart, args.as_of, **options).row_counts()


def extract_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run only the extraction batch."""
    landing = LandingArea(spark, args.landing, args.compression)
    run_extraction(
        _build_source(spark, args), args.logs, landing, args.as_of, _utc_now()
    )
    return landing.record_counts()


def load_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run only the load batch, or some of its loads, from a landing folder."""
    landing = LandingArea(spark, args.landing)
    mart = Mart(spark, args.mart)
    return summarise_batch(
        mart,
        load_landed(
            landing, mart, args.as_of, args.loads or LOADS, _utc_now(), args.order_delta
        ),
    )


def backfill_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the orders of old delimited files that the fact lacks, and show the files that were refused."""
    return add_order_files(Mart(spark, args.mart), args.files, _utc_now())


def publish_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give the mart's tables, reports, rejects and run log catalog names that follow its later loads."""
    publish_to_catalog(Mart(spark, args.mart), args.name)


def status_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show how far each job got in the newest batch."""
    mart = Mart(spark, args.mart)
    logs = (get_landing_area(mart).run_log, mart.run_log)
    return union_all(
        get_job_states(log.read(), log.registered_jobs()) for log in logs
    ).orderBy("phase", "job_id")


def restart_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Let the next refresh resume a stopped load job at its bookmark."""
    batch = Mart(spark, args.mart).run_log.unfinished_batch()
    if batch is None:
        raise RunRefused("no load batch is open")
    batch.mark_restart(args.job)


def close_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give up on the open batch: what it has loaded becomes visible, and later days can run."""
    mart = Mart(spark, args.mart)
    batch = (
        get_landing_area(mart).run_log.unfinished_batch()
        or mart.run_log.unfinished_batch()
    )
    if batch is None:
        raise RunRefused("no batch is open")
    batch.close(force=True)
    refresh_published_views(mart)


def sql_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Query the mart's tables and report views."""
    return run_sql(Mart(spark, args.mart).snapshot(), args.statement, args.as_of)


def check_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the rows that break each of the mart's key, lookup and history rules."""
    return violations(Mart(spark, args.mart).snapshot())


def unused_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders that later batches have replaced, for housekeeping to remove."""
    for path in Mart(spark, args.mart).unused_folders():
        print(path)


def stage_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage a folder of delimited files and show the files that were refused."""
    table = next(table for table in TABLES if table.name == args.table)
    return stage_files(spark, args.files, table, args.stage).refused_files


def stream_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job until it has caught up, or for good with --every."""
    job_class, inputs = STREAMS[args.job], {}
    if job_class is CountryTraffic:
        if not args.mart:
            raise RunRefused(
                "country-traffic needs --mart, for the countries of the logins"
            )
        inputs["parties"] = Mart(spark, args.mart).snapshot().parties()
    job = job_class(spark, args.inbox, args.folder, **inputs)
    job.start(args.every).awaitTermination()
    return job.result()


def run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the listed jobs on an archive."""
    return catalog.jobs()[args.job](spark, args.archive)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quaymart", description="Build and query the sales mart."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made jobs.")

    def command(action, *required: str, dated: bool = False) -> argparse.ArgumentParser:
        name = action.__name__.removesuffix("_command")
        subparser = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        for folder in required:
            subparser.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        if dated:
            subparser.add_argument(
                "--as-of",
                type=date.fromisoformat,
                default=_utc_now().date(),
                help="default: today",
            )
        return subparser

    refreshing = command(refresh_command, "logs", "mart", dated=True)
    loading = command(load_command, "landing", "mart", dated=True)
    loading.add_argument(
        "loads", nargs="*", help=f"any of {', '.join(LOADS)}; default: all"
    )
    for either in (refreshing, loading):
        either.add_argument(
            "--order-delta",
            action="store_true",
            help="load only recently updated orders",
        )
    for extracting in (
        refreshing,
        command(extract_command, "logs", "landing", dated=True),
    ):
        source = extracting.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--archive", metavar="FOLDER", help="Parquet tables of dated extracts"
        )
        source.add_argument("--database", help="catalog database with the live tables")
        extracting.add_argument("--compression", choices=COMPRESSIONS, default="none")
    command(backfill_command, "files", "mart")
    command(publish_command, "mart").add_argument(
        "name", help="the namespace of the tables"
    )
    for action in (status_command, close_command, check_command, unused_command):
        command(action, "mart")
    command(restart_command, "mart").add_argument("job", help="for example load_orders")
    command(sql_command, "mart", dated=True).add_argument("statement")
    command(stage_command, "files", "stage").add_argument(
        "table", choices=[table.name for table in TABLES]
    )
    streaming = command(stream_command, "inbox", "folder")
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument("--every", metavar="INTERVAL", help="for example '1 minute'")
    streaming.add_argument("--mart", metavar="FOLDER")
    command(run_command, "archive").add_argument(
        "job", choices=catalog.jobs(), metavar="job"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in catalog.jobs().items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quaymart").setLevel(logging.INFO)
    try:
        result = args.action(SparkSession.getActiveSession() or build_session(), args)
    except RunRefused as refusal:
        raise SystemExit(f"refused: {refusal}") from None
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=60)
