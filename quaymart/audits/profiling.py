"""Column-level profiling of the raw extracts, used to detect data drift in a source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.operators.sets import union_all
from quaymart.schemas import TABLES, Table
from quaymart.sources.archive import Archive


def _typed_value_sql(position: int, name: str, data_type: str) -> str:
    """Build SQL for a struct that holds a value in the field for its type, avoiding a cast to string."""
    string_sql = name if data_type == "string" else "string(NULL)"
    double_sql = name if data_type == "double" else "double(NULL)"
    bigint_sql = {"bigint": name, "date": f"bigint(unix_date({name}))"}.get(
        data_type, "bigint(NULL)"
    )
    return f"struct({position} AS position, {string_sql} AS text, {double_sql} AS real, {bigint_sql} AS whole)"


def profile_extracts(extracts: DataFrame, table: Table) -> DataFrame:
    """Compute null, exact distinct and blank counts and maximum string length per column and extract.

    A single scan computes value frequencies, and every statistic is derived from them.
    """
    structs_sql = ", ".join(
        _typed_value_sql(position, *column)
        for position, column in enumerate(table.schema.items())
    )
    frequencies = (
        extracts.selectExpr("extract_date", f"inline(array({structs_sql}))")
        .groupBy("extract_date", "position", "text", "real", "whole")
        .agg(F.count("*").alias("times"))
        .withColumn(
            "is_null", F.expr("text IS NULL AND real IS NULL AND whole IS NULL")
        )
    )
    column_name = F.get(F.lit(list(table.schema)), "position")
    is_string = F.get(F.lit(list(table.schema.values())), "position") == "string"
    return (
        frequencies.groupBy(
            F.lit(table.name).alias("table_name"), "extract_date", "position"
        )
        .agg(
            column_name.alias("column_name"),
            F.expr("sum(times) AS row_count"),
            F.expr("sum(IF(is_null, times, 0)) AS null_count"),
            F.expr("count_if(NOT is_null) AS distinct_count"),
            F.when(is_string, F.expr("sum(IF(trim(text) = '', times, 0))")).alias(
                "blank_count"
            ),
            F.expr("max(length(text)) AS max_length"),
        )
        .drop("position")
    )


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of every extract of the five source tables."""
    archive = Archive(spark, source_dir)
    return union_all(
        profile_extracts(archive.extracts(table), table) for table in TABLES
    )
