"""Replay an archive through a streaming job, to rebuild its tables or test a change on historical data.

The data is delivered in groups of files (waves). The job is restarted for each wave from its persisted state alone.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.dates import date_literal
from quaymart.schemas import Table
from quaymart.sources.archive import Archive
from quaymart.sources.files import Folder
from quaymart.sources.scratch import create_scratch_folder
from quaymart.sources.text_files import split_into_chunks, write_lines
from quaymart.streaming.job import StreamJob

# Creates a job from a Spark session, an inbox path and a state folder path.
StreamJobFactory = Callable[[SparkSession, str, str], StreamJob]


def replay_log_files(
    archive: Archive, job_factory: StreamJobFactory, num_waves: int = 2
) -> DataFrame:
    """Replay all web server files out of order, assigning each whole file to a wave by the hash of its name."""
    root = create_scratch_folder(archive.spark, "replay")
    lines_df = split_into_chunks(archive.server_lines()).withColumn(
        "wave", F.pmod(F.xxhash64("file_name"), F.lit(num_waves))
    )
    write_lines(lines_df, f"{root}/waiting", within=("wave",))
    return _run_replay(archive.spark, root, job_factory)


def replay_extracts(
    archive: Archive,
    table: Table,
    job_factory: StreamJobFactory,
    newest_first: bool = False,
) -> DataFrame:
    """Replay a table's extracts in two waves: one for all earlier extracts and one for the newest."""
    root = create_scratch_folder(archive.spark, "replay")
    is_newest = F.col("extract_date") == date_literal(archive.latest_date(table))
    wave = (is_newest != newest_first).cast("int")
    archive.extracts(table).withColumn("wave", wave).write.partitionBy("wave").parquet(
        f"{root}/waiting"
    )
    return _run_replay(archive.spark, root, job_factory)


def _run_replay(
    spark: SparkSession, root: str, job_factory: StreamJobFactory
) -> DataFrame:
    folder = Folder(spark, root)
    inbox = f"{root}/inbox"
    state_path = f"{root}/state"
    Folder(spark, inbox).create()
    for wave in folder.names("waiting"):
        folder.rename(f"waiting/{wave}", f"inbox/{wave}")
        job_factory(spark, inbox, state_path).catch_up()
    return job_factory(spark, inbox, state_path).result()
