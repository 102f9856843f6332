"""Run the end-to-end pipeline as logged batches: extract to files, load from those files, and publish."""

from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.dates import REPORTING_DAY, date_literal, start_of_day
from quaymart.operators.calendar import build_calendar
from quaymart.operators.merges import INSERTED, UPDATED
from quaymart.plans.catalog_views import refresh_published_views
from quaymart.plans.extraction import DATASETS, LandingArea, run_extraction
from quaymart.plans.loading import MERGED, REJECTS_WRITTEN, TableLoad
from quaymart.plans.mart import Mart, Snapshot, open_mart
from quaymart.plans.publishing import publish
from quaymart.plans.run_log import Batch, JobStoppedError, RunRefused, Step
from quaymart.schemas import DIMENSIONS, ORDERS, PRICE, TABLES, Table
from quaymart.session import run_concurrently
from quaymart.sources.archive import Archive, Source
from quaymart.sources.files import Folder
from quaymart.sources.scratch import create_scratch_folder
from quaymart.sources.text_files import split_into_chunks, write_lines

LOADS = (*(table.name for table in TABLES), "weblog")

# Compress to save space: a replay lands every archived day in one run, and all of those files stay on disk.
REPLAY_COMPRESSION = "snappy"


def run_load(
    mart: Mart,
    extract_readers: Mapping[Table, Callable[[], DataFrame]],
    as_of: date,
    read_log_lines: Callable[[], DataFrame] | None = None,
    run_time: datetime | None = None,
    stop_at: Mapping[str, str] | None = None,
) -> Batch:
    """Load one day's extracts and log files as a single logged batch.

    Changes become visible to readers only when the whole batch completes. After a failure, rerunning
    the same day skips completed jobs, resumes those marked for restart and reruns the rest from the start.
    `stop_at` maps job names to the bookmark to stop at, for example to inspect rejects before merging.
    A date earlier than a table's latest loaded date is rejected without opening a batch.
    """
    for table in extract_readers:
        mart.refuse_older(table, as_of)
    batch = mart.run_log.open_or_continue(
        as_of, run_time or start_of_day(as_of), mart.latest_batch() + 1
    )

    def build_steps(table: Table) -> list[Step]:
        job = TableLoad(mart, table, batch.id, as_of, batch.run_time)
        return job.steps(
            lambda: extract_readers[table]().withColumn(
                "extract_date", date_literal(as_of)
            )
        )

    def load_tables() -> None:
        for tier in (DIMENSIONS, (PRICE, ORDERS)):
            batch.run_pending(
                {
                    f"load_{table.name}": build_steps(table)
                    for table in tier
                    if table in extract_readers
                },
                stop_at,
            )

    run_concurrently(
        mart.spark,
        [
            load_tables,
            partial(
                batch.run_pending,
                _independent_jobs(mart, batch, read_log_lines),
                stop_at,
            ),
        ],
    )
    batch.close()
    refresh_published_views(mart)
    return batch


def _independent_jobs(
    mart: Mart, batch: Batch, read_log_lines: Callable[[], DataFrame] | None
) -> dict[str, list[Step]]:
    """Return the batch's jobs that don't depend on the dimension loads."""
    jobs = {}
    if read_log_lines:
        jobs["load_weblog"] = [
            Step(
                MERGED,
                lambda: mart.weblog.append_new_files(
                    read_log_lines(), batch.id, batch.run_time
                ),
            ),
            Step("AFTER_FILE_LIST", partial(mart.weblog.remember_files, batch.id)),
        ]
    if mart.calendar.latest_batch() in (0, batch.id):
        calendar_df = build_calendar(mart.spark, batch.run_time)
        jobs["load_calendar"] = [
            Step(
                MERGED,
                partial(
                    mart.calendar.replace, calendar_df, batch.id, inserted=F.count("*")
                ),
            )
        ]
    return jobs


def load_landed(
    landing: LandingArea,
    mart: Mart,
    as_of: date,
    load_names: Collection[str] = LOADS,
    run_time: datetime | None = None,
    order_delta: bool = False,
) -> Batch:
    """Call `run_load` using only the files in a landing area. Tables not in `load_names` are left unchanged."""
    if unknown_names := set(load_names) - set(LOADS):
        raise RunRefused(
            f"there is no load of {', '.join(sorted(unknown_names))}; choose from {', '.join(LOADS)}"
        )
    selected_tables = [table for table in TABLES if table.name in load_names]
    extract_readers = {
        table: partial(landing.staged, table, order_delta and table is ORDERS)
        for table in selected_tables
    }
    return run_load(
        mart,
        extract_readers,
        as_of,
        landing.log_lines if "weblog" in load_names else None,
        run_time,
    )


def summarise_batch(mart: Mart, batch: Batch) -> DataFrame:
    """Return the logged metrics and resulting table row count for each load in a just-completed batch."""
    counts_by_table = {
        name: entry.counts for name in LOADS if (entry := batch.entry(f"load_{name}"))
    }

    def build_count_expr(metric: str) -> str:
        map_entries = ", ".join(
            f"'{name}', {counts.get(metric, 0)}L"
            for name, counts in counts_by_table.items()
        )
        return f"map({map_entries})[table_name] AS {metric}"

    return (
        Snapshot(mart, batch.id)
        .row_counts(counts_by_table)
        .selectExpr(
            f"{batch.id}L AS batch_id",
            "table_name",
            f"DATE '{batch.as_of}' AS as_of",
            *map(build_count_expr, (INSERTED, UPDATED, "rejected")),
            "row_count",
        )
    )


def get_landing_area(mart: Mart, compression: str = "none") -> LandingArea:
    return LandingArea(mart.spark, f"{mart.path}/landing", compression)


def extract_and_load(
    source: Source,
    server_folder: str,
    mart: Mart,
    as_of: date,
    run_time: datetime | None = None,
    order_delta: bool = False,
    compression: str = "none",
) -> Batch:
    """Run one day's extraction batch, then load the mart from the landed files.

    Previously loaded log files are neither opened nor landed. With `order_delta`, only recently
    updated orders are extracted and loaded. This is much cheaper, but only a full load retries
    previously rejected orders.

    Rerun after a failure. If the load had already started, it resumes from the files already landed.
    """
    for table in TABLES:
        mart.refuse_older(table, as_of)
    landing = get_landing_area(mart, compression)
    if not mart.run_log.unfinished_batch():
        datasets = [
            name
            for name in DATASETS
            if name != ("orders" if order_delta else "orders_delta")
        ]
        find_new_files = mart.weblog.new_files_in
        run_extraction(
            source,
            server_folder,
            landing,
            as_of,
            run_time,
            datasets=datasets,
            choose_logs=find_new_files,
        )
    return load_landed(landing, mart, as_of, LOADS, run_time, order_delta)


def refresh(
    source: Source, server_folder: str, mart: Mart, as_of: date, **options
) -> Snapshot:
    """Run the daily job: call `extract_and_load` with the given options, then publish the mart's views."""
    snapshot = Snapshot(
        mart, extract_and_load(source, server_folder, mart, as_of, **options).id
    )
    publish(snapshot, as_of)
    return snapshot


def daily_server_folders(
    archive: Archive, batch_dates: Sequence[date], as_of: date | None = None
) -> dict[date, str]:
    """Restore one web server folder per batch date up to `as_of`, with the files written since the previous batch.

    Each file is assigned to the first batch on or after the date in its name, falling back to the last batch.
    Files dated after `as_of` are excluded.
    """
    root = f"{create_scratch_folder(archive.spark, 'server')}/days"
    date_strings = [f"{day:%Y%m%d}" for day in batch_dates]
    file_date = F.regexp_substr("file_name", F.lit(r"\d{8}"))
    candidate_dates = F.filter(
        F.lit(date_strings), lambda date_string: date_string >= file_date
    )
    batch_date = F.coalesce(F.array_min(candidate_dates), F.lit(date_strings[-1]))
    lines = archive.server_lines()
    if as_of:
        lines = lines.filter(F.greatest(file_date, batch_date) <= f"{as_of:%Y%m%d}")
    write_lines(
        split_into_chunks(lines).withColumn("day", batch_date),
        root,
        within=("day",),
        compression=REPLAY_COMPRESSION,
    )

    folders = {
        day: f"{root}/day={day:%Y%m%d}" for day in batch_dates if day <= (as_of or day)
    }
    for path in folders.values():
        Folder(archive.spark, path).create()
    return folders


def catch_up(archive: Archive, mart: Mart, as_of: date | None = None) -> date:
    """Extract and load each pending archived day up to `as_of`. Return the archive's latest date."""
    batch_dates = archive.extract_dates(*TABLES) or [as_of or REPORTING_DAY]
    latest_batch = mart.run_log.newest_batch()
    for day, server_folder in daily_server_folders(archive, batch_dates, as_of).items():
        if (
            latest_batch is None
            or day > latest_batch.as_of
            or (day == latest_batch.as_of and latest_batch.is_open)
        ):
            extract_and_load(
                archive, server_folder, mart, day, compression=REPLAY_COMPRESSION
            )
    return batch_dates[-1]


def mart_refresh(
    spark: SparkSession,
    source_dir: str,
    mart_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Refresh a mart once per pending archived day and return its row and reject counts.

    By default, create a new mart in scratch space and load it with no cutoff date.
    """
    mart = open_mart(spark, mart_dir)
    last_day = catch_up(Archive(spark, source_dir), mart, as_of)
    snapshot = mart.snapshot()
    publish(snapshot, as_of or last_day)
    return snapshot.row_counts()


def load_batch_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate failure recovery: stop the last day's order load after it writes its rejects, then resume it.

    Return the order fact table, which must match the result of an uninterrupted run.
    """
    archive = Archive(spark, source_dir)
    path = create_scratch_folder(spark, "mart")
    tables = (*DIMENSIONS, ORDERS)

    def load_day(day: date, stop_at: Mapping[str, str] | None = None) -> None:
        extract_readers = {
            table: partial(archive.extract_on, table, day) for table in tables
        }
        run_load(Mart(spark, path), extract_readers, day, stop_at=stop_at)

    *earlier_days, last_day = archive.extract_dates(*tables) or [REPORTING_DAY]
    for day in earlier_days:
        load_day(day)
    with suppress(JobStoppedError):
        load_day(last_day, stop_at={"load_orders": REJECTS_WRITTEN})
    Mart(spark, path).run_log.unfinished_batch().mark_restart("load_orders")
    load_day(last_day)

    fact_df = Mart(spark, path).snapshot().table(ORDERS)
    return fact_df.select(
        "order_key",
        "order_num",
        "seller",
        "prod_id",
        "delivery_status",
        "total_amount",
        "rcd_insert_dt",
    )
