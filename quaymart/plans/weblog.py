"""Web log storage: parsed hits, quarantined lines and a manifest of loaded files."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.dates import REPORTING_DAY, start_of_day, utc_timestamp_literal
from quaymart.schemas import FILE_LINES, HIT
from quaymart.sources.access_log import LOG_FILE_GLOB, parse_lines, split_fields
from quaymart.sources.archive import Archive
from quaymart.sources.scratch import create_scratch_folder
from quaymart.sources.tables import AppendOnlyTable, PartitionSpec
from quaymart.sources.text_files import restore_text_files, list_files, read_lines

_HIT_COLUMNS = {
    "file_name": "string",
    **HIT,
    "rcd_insert_dt": "timestamp",
    "rcd_update_dt": "timestamp",
}
_LOADED, _QUARANTINED = 0, 1
_QUARANTINE_PARTITION = PartitionSpec(
    "quarantined", f"IF(reject_reason IS NULL, {_LOADED}, {_QUARANTINED})"
)
_REJECT_COLUMNS = ("file_name", "reject_reason", "line")


class WebLog:
    """Stores hits and quarantined lines as two partitions of one table, written atomically in one pass."""

    def __init__(self, spark: SparkSession, path: str):
        schema = {**_HIT_COLUMNS, "reject_reason": "string", "line": "string"}
        self.lines = AppendOnlyTable(
            spark, f"{path}/lines", schema, _QUARANTINE_PARTITION
        )
        self.loaded_files = AppendOnlyTable(
            spark, f"{path}/files", {"file_name": "string", "lines": "bigint"}
        )

    def hits(self, batch_id: int | None = None) -> DataFrame:
        return self.lines.read(batch_id, [_LOADED]).selectExpr(*_HIT_COLUMNS)

    def rejects(self, batch_id: int | None = None) -> DataFrame:
        return self.lines.read(batch_id, [_QUARANTINED]).selectExpr(*_REJECT_COLUMNS)

    def hits_sql(self, batch_id: int) -> str:
        return f"SELECT {', '.join(_HIT_COLUMNS)} FROM ({self.lines.as_sql(batch_id)}) WHERE quarantined = {_LOADED}"

    def rejects_sql(self, batch_id: int) -> str:
        columns = ", ".join(_REJECT_COLUMNS)
        return f"SELECT {columns} FROM ({self.lines.as_sql(batch_id)}) WHERE quarantined = {_QUARANTINED}"

    def new_files_in(self, log_dir: str) -> list[str]:
        """List the names of log files in `log_dir` that have not been loaded, without opening them."""
        files_df = list_files(self.lines.spark, log_dir, LOG_FILE_GLOB)
        return [
            name
            for (name,) in files_df.join(
                self.loaded_files.read(), "file_name", "left_anti"
            ).collect()
        ]

    def append(
        self, lines_df: DataFrame, batch_id: int, run_time: datetime
    ) -> dict[str, int]:
        """Parse and append lines without a shuffle. Duplicate lines are preserved."""
        run_ts = utc_timestamp_literal(run_time)
        parsed_df = parse_lines(lines_df.select("file_name", "line")).withColumns(
            {
                "line": F.expr("nvl2(reject_reason, line, NULL)"),
                "rcd_insert_dt": run_ts,
                "rcd_update_dt": run_ts,
            }
        )
        return self.lines.append(
            parsed_df,
            batch_id,
            inserted=F.expr("count_if(reject_reason IS NULL)"),
            rejected=F.count("reject_reason"),
        )

    def append_new_files(
        self, lines_df: DataFrame, batch_id: int, run_time: datetime
    ) -> dict[str, int]:
        """Append lines from files that were not loaded by an earlier batch."""
        last_batch_id = self.lines.latest_batch()
        if self.loaded_files.latest_batch() < last_batch_id < batch_id:
            # The previous load appended its lines but stopped before updating the manifest.
            self.remember_files(last_batch_id)
        new_lines_df = lines_df.join(
            self.loaded_files.read(batch_id - 1), "file_name", "left_anti"
        )
        return self.append(new_lines_df, batch_id, run_time)

    def remember_files(self, batch_id: int) -> dict[str, int]:
        files_df = (
            self.lines.read(batch_id, after=batch_id - 1)
            .groupBy("file_name")
            .agg(F.count("*").alias("lines"))
        )
        return self.loaded_files.append(files_df, batch_id, files=F.count("*"))

    def load(self, lines_df: DataFrame, run_time: datetime) -> None:
        """Load each file exactly once, outside a batch run. An interrupted load is safe to retry."""
        batch_id = self.lines.latest_batch() + 1
        self.append_new_files(lines_df, batch_id, run_time)
        self.remember_files(batch_id)


def selected_log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the lines of web server files whose names match `LOG_FILE_GLOB`."""
    log_dir = restore_text_files(Archive(spark, source_dir).server_lines())
    return read_lines(spark, log_dir, LOG_FILE_GLOB).select("file_name", "line")


def staged_log_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten string fields of each well-formed log line, before timestamp validation."""
    return (
        split_fields(Archive(spark, source_dir).log_lines())
        .filter("NOT malformed")
        .drop("line", "malformed")
    )


def malformed_log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the log lines that cannot be split into ten fields."""
    return (
        split_fields(Archive(spark, source_dir).log_lines())
        .filter("malformed")
        .select(*FILE_LINES)
    )


def loaded_log_files(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Load files dated before `as_of`, then rerun on all files, which must append only the new ones.

    Returns the web log's file manifest, with the number of lines loaded from each file.
    """
    lines_df = Archive(spark, source_dir).log_lines()
    weblog = WebLog(spark, create_scratch_folder(spark, "weblog"))
    weblog.load(
        lines_df.filter(F.col("file_name") < f"weblog_{as_of:%Y%m%d}"),
        start_of_day(as_of - timedelta(1)),
    )
    weblog.load(lines_df, start_of_day(as_of))
    return weblog.loaded_files.read()
