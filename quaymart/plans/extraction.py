"""Extract source tables and log files to a landing area as text files."""

from collections.abc import Callable, Collection
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.dates import LOOKBACK_DAYS, start_of_day, is_recently_updated
from quaymart.operators.sets import union_all
from quaymart.plans.run_log import Batch, RunLog, Step
from quaymart.schemas import COMPANY, CUSTOMER, ORDERS, PRICE, PRODUCT, TABLES, Table
from quaymart.session import run_concurrently
from quaymart.sources.access_log import LOG_FILE_GLOB
from quaymart.sources.archive import Archive, Source
from quaymart.sources.delimited import read_extract, write_extract
from quaymart.sources.scratch import create_scratch_folder
from quaymart.sources.text_files import restore_text_files, read_lines, write_lines

DATASETS = (*(table.name for table in TABLES), "orders_delta", "weblog")
JOBS = ("extraction_batch", *(f"extract_{dataset}" for dataset in DATASETS))

# Takes a directory path and returns the names of the files to read from it.
FileSelector = Callable[[str], Collection[str]]


class LandingArea:
    """The directory that extraction writes to and loading reads from.

    Each dataset has its own subdirectory, so it can be overwritten independently. Extracts and logs are
    written with the given `compression` codec; on read, the codec is detected from the files.
    """

    def __init__(self, spark: SparkSession, path: str, compression: str = "none"):
        self.spark = spark
        self.compression = compression
        self.path = str(path).rstrip("/")
        self.log_folder = f"{self.path}/WEBLOG"
        self.run_log = RunLog(spark, f"{self.path}/run_log", "EXTRACTION", JOBS)

    def folder(self, table: Table, delta: bool = False) -> str:
        return f"{self.path}/{'DELTA' if delta else 'DATA'}_{table.name.upper()}"

    def unload(self, source: Source, table: Table, as_of: date) -> None:
        """Overwrite the full extract of a table."""
        write_extract(
            source.rows_on(table, as_of),
            self.folder(table),
            table.schema,
            self.compression,
        )

    def unload_order_delta(
        self, source: Source, as_of: date, lookback_days: int = LOOKBACK_DAYS
    ) -> None:
        """Overwrite the incremental extract of recently updated orders."""
        recent_orders = source.rows_on(ORDERS, as_of).filter(
            is_recently_updated(as_of, lookback_days)
        )
        write_extract(
            recent_orders,
            self.folder(ORDERS, delta=True),
            ORDERS.schema,
            self.compression,
        )

    def collect_logs(
        self, server_log_dir: str, file_selector: FileSelector | None = None
    ) -> None:
        """Overwrite the landed logs with the web server's log files, optionally filtered by `file_selector`.

        This requires no shuffle and opens only the selected files.
        """
        file_names = file_selector(server_log_dir) if file_selector else None
        write_lines(
            read_lines(self.spark, server_log_dir, LOG_FILE_GLOB, file_names),
            self.log_folder,
            compression=self.compression,
        )

    def staged(self, table: Table, delta: bool = False) -> DataFrame:
        return read_extract(self.spark, self.folder(table, delta), table.schema)

    def log_lines(self) -> DataFrame:
        return read_lines(self.spark, self.log_folder, LOG_FILE_GLOB)

    def record_counts(self) -> DataFrame:
        """Count the records currently in each dataset's files."""
        landed_datasets = [
            *(self.staged(table) for table in TABLES),
            self.staged(ORDERS, delta=True),
            self.log_lines(),
        ]
        return _count_records(dict(zip(DATASETS, landed_datasets, strict=True)))


def _count_records(datasets: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.selectExpr(f"'{name}' AS dataset", "count(*) AS record_count")
        for name, df in datasets.items()
    )


def run_extraction(
    source: Source,
    server_log_dir: str | None,
    landing: LandingArea,
    as_of: date,
    run_time: datetime | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    datasets: Collection[str] = DATASETS,
    choose_logs: FileSelector | None = None,
) -> Batch:
    """Run the extraction jobs as one logged batch, by default for all seven datasets and all log files.

    After a failure, rerunning for the same date runs only the incomplete jobs. No other date can be
    extracted until the batch completes.
    """
    actions = [
        *(partial(landing.unload, source, table, as_of) for table in TABLES),
        partial(landing.unload_order_delta, source, as_of, lookback_days),
        partial(landing.collect_logs, server_log_dir, choose_logs),
    ]
    batch = landing.run_log.open_or_continue(as_of, run_time or start_of_day(as_of))
    steps = {
        dataset: [Step("AFTER_LANDING", action)]
        for dataset, action in zip(DATASETS, actions, strict=True)
    }
    batch.run_pending({f"extract_{dataset}": steps[dataset] for dataset in datasets})
    batch.close()
    return batch


def landing_area(
    spark: SparkSession, path: str | None = None, compression: str = "none"
) -> LandingArea:
    """Return the landing area at `path`, defaulting to a new scratch directory."""
    return LandingArea(
        spark, path or create_scratch_folder(spark, "landing"), compression
    )


def extract_table(
    spark: SparkSession, source_dir: str, table: Table, landing_dir: str | None = None
) -> DataFrame:
    """Extract the latest snapshot of a table to delimited files and read it back."""
    archive = Archive(spark, source_dir)
    landing = landing_area(spark, landing_dir)
    landing.unload(archive, table, archive.latest_date(table))
    return landing.staged(table)


def extract_product(
    spark: SparkSession, source_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Extract the product table to delimited files and read it back."""
    return extract_table(spark, source_dir, PRODUCT, landing_dir)


def extract_company(
    spark: SparkSession, source_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Extract the company table to delimited files and read it back."""
    return extract_table(spark, source_dir, COMPANY, landing_dir)


def extract_customer(
    spark: SparkSession, source_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Extract the customer table to delimited files and read it back."""
    return extract_table(spark, source_dir, CUSTOMER, landing_dir)


def extract_price(
    spark: SparkSession, source_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Extract the price list to delimited files and read it back."""
    return extract_table(spark, source_dir, PRICE, landing_dir)


def extract_orders(
    spark: SparkSession, source_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Extract the order table to delimited files and read it back."""
    return extract_table(spark, source_dir, ORDERS, landing_dir)


def extract_orders_delta(
    spark: SparkSession,
    source_dir: str,
    landing_dir: str | None = None,
    as_of: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Extract only the recently updated orders to delimited files and read them back."""
    archive = Archive(spark, source_dir)
    landing = landing_area(spark, landing_dir)
    landing.unload_order_delta(
        archive, as_of or archive.latest_date(ORDERS), lookback_days
    )
    return landing.staged(ORDERS, delta=True)


def round_trip_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all archived customer rows to delimited files and read them back."""
    output_dir = f"{create_scratch_folder(spark, 'files')}/customers"
    write_extract(
        Archive(spark, source_dir).extracts(CUSTOMER), output_dir, CUSTOMER.dated_schema
    )
    return read_extract(spark, output_dir, CUSTOMER.dated_schema)


def extract_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the latest snapshots of all five tables concurrently and return their record counts."""
    extracts = run_concurrently(
        spark, [partial(extract_table, spark, source_dir, table) for table in TABLES]
    )
    return _count_records(
        {table.name: df for table, df in zip(TABLES, extracts, strict=True)}
    )


def extract_weblog(
    spark: SparkSession, source_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Copy the web server's logs to the landing area and return each landed file's line and byte counts."""
    landing = landing_area(spark, landing_dir)
    landing.collect_logs(restore_text_files(Archive(spark, source_dir).server_lines()))
    return (
        landing.log_lines()
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(F.octet_length("line")).alias("byte_count"),
        )
    )


def extraction_batch(
    spark: SparkSession,
    source_dir: str,
    landing_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Run the extraction batch, by default for the latest date; return each dataset's status and record count."""
    archive = Archive(spark, source_dir)
    landing = landing_area(spark, landing_dir)
    batch = run_extraction(
        archive,
        restore_text_files(archive.server_lines()),
        landing,
        as_of or archive.latest_date(*TABLES),
    )
    job_statuses = (
        landing.run_log.read()
        .filter(F.col("batch_id") == batch.id)
        .groupBy("job_name", "batch_id")
        .agg(F.max_by("status", "attempt").alias("status"))
    )
    return (
        landing.record_counts()
        .join(job_statuses, F.expr("job_name = 'extract_' || dataset"))
        .select("dataset", "batch_id", "status", "record_count")
    )
