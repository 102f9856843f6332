"""Load delimited files into typed staging tables. Each file is loaded or rejected in full."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.dates import REPORTING_DAY
from quaymart.operators.screening import rejected, validate_keys
from quaymart.plans.extraction import LandingArea, landing_area
from quaymart.schemas import CUSTOMER, ORDERS, Table, to_ddl
from quaymart.sources.archive import Archive
from quaymart.sources.delimited import (
    find_bad_records,
    is_possibly_malformed,
    parse_records,
)
from quaymart.sources.outputs import overwrite_parquet
from quaymart.sources.scratch import create_scratch_folder
from quaymart.sources.text_files import restore_text_files, number_lines, read_lines


class StagingResult(NamedTuple):
    rows: DataFrame
    refused_files: DataFrame


def bad_lines(lines_df: DataFrame, table: Table) -> DataFrame:
    """Return the numbered lines that fail schema validation, with the reject reason."""
    return find_bad_records(lines_df, table.schema).select(
        "file_name", "line_no", "reason", "column_name", "line"
    )


def refused_files(lines_df: DataFrame, table: Table) -> DataFrame:
    """Return one row per rejected file, with its bad line count and first bad line."""
    first_error = F.min(F.struct("line_no", "reason", "column_name", "line"))
    return (
        bad_lines(lines_df, table)
        .groupBy("file_name")
        .agg(F.count("*").alias("bad_lines"), first_error.alias("first"))
        .select("file_name", "bad_lines", "first.*")
    )


def stage_files(
    spark: SparkSession, input_dir: str, table: Table, staging_dir: str
) -> StagingResult:
    """Overwrite a staging table with records from valid files and write a report of rejected files."""
    lines_df = read_lines(spark, input_dir)
    suspect_lines_df = number_lines(lines_df, is_possibly_malformed(table.schema))
    rejected_df = overwrite_parquet(
        refused_files(suspect_lines_df, table),
        f"{staging_dir}/{table.name}_refused_files",
    )
    valid_lines_df = lines_df.select("file_name", "line").join(
        rejected_df, "file_name", "left_anti"
    )
    records_df = parse_records(valid_lines_df, table.schema)
    return StagingResult(
        overwrite_parquet(records_df, f"{staging_dir}/{table.name}"), rejected_df
    )


def stage_extract(landing: LandingArea, table: Table, staging_dir: str) -> DataFrame:
    """Overwrite a staging table with the typed rows of a landed extract. Any bad row fails the load."""
    return overwrite_parquet(landing.staged(table), f"{staging_dir}/{table.name}")


def stage_order_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the latest order extract and return the staging table."""
    archive = Archive(spark, source_dir)
    landing = landing_area(spark)
    landing.unload(archive, ORDERS, archive.latest_date(ORDERS))
    return stage_extract(landing, ORDERS, create_scratch_folder(spark, "stage"))


def last_customer_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate each customer extract, overwriting the reject table so only the last extract's rejects remain."""
    archive = Archive(spark, source_dir)
    path = create_scratch_folder(spark, "rejects")
    for day in archive.extract_dates(CUSTOMER) or [REPORTING_DAY]:
        rejected(validate_keys(archive.extract_on(CUSTOMER, day), CUSTOMER)).write.mode(
            "overwrite"
        ).parquet(path)
    return spark.read.schema(to_ddl(CUSTOMER.reject_schema)).parquet(path)


def stage_order_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the archived order files and return the staging table, excluding files with bad lines."""
    input_dir = restore_text_files(Archive(spark, source_dir).order_file_lines())
    return stage_files(
        spark, input_dir, ORDERS, create_scratch_folder(spark, "stage")
    ).rows


def stage_file_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every line that would cause its order file to be rejected during staging."""
    return bad_lines(Archive(spark, source_dir).order_file_lines(), ORDERS)
