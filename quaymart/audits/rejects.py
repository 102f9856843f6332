"""Report rejected rows and their reject reasons across all archived extracts.

These jobs apply the same validation rules as the loads, but do not require a loaded mart.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaymart.functions.rows import differs_from_previous, fingerprint
from quaymart.operators.lookups import MembersProvider
from quaymart.operators.merges import INSERTED, UNCHANGED, UPDATED, with_load_time
from quaymart.operators.screening import rejected, validate_keys
from quaymart.operators.sets import union_all
from quaymart.plans.loading import resolve_dimension_keys, validate_extracts
from quaymart.schemas import (
    COMPANY,
    DIMENSIONS,
    ORDERS,
    PRICE,
    PRODUCT,
    TABLES,
    Table,
    conform,
)
from quaymart.session import run_concurrently
from quaymart.sources.access_log import parse_lines
from quaymart.sources.archive import Archive
from quaymart.sources.outputs import overwrite_parquet
from quaymart.sources.scratch import materialize, create_scratch_folder

# Source columns that are not loaded into the order fact, so change detection ignores them.
_NOT_LOADED_COLUMNS = ("total_amount", "last_update_dt")


def read_archived_members(
    archive: Archive, dimensions: tuple[Table, ...] = DIMENSIONS
) -> MembersProvider:
    """Return a provider of dimension members, each effective from its first valid row.

    Business ids are used in place of surrogate keys.
    """
    member_rows = union_all(
        archive.sound(table).selectExpr(
            f"'{table.name}' AS dimension",
            f"{table.id[0]} AS member_id",
            "extract_date",
        )
        for table in dimensions
    )
    known_since = F.min("extract_date").cast("timestamp_ntz").alias("known_since")
    members = materialize(
        member_rows.groupBy("dimension", "member_id").agg(known_since)
    )
    return lambda table: members.filter(f"dimension = '{table.name}'").selectExpr(
        "member_id", "member_id AS member_key", "known_since"
    )


def _write_rejects(
    validated: DataFrame, table: Table, rejects_dir: str | None
) -> DataFrame:
    rejects_dir = rejects_dir or create_scratch_folder(
        validated.sparkSession, "rejects"
    )
    return overwrite_parquet(
        conform(rejected(validated), table.reject_schema),
        f"{rejects_dir}/{table.name}_rejects",
    )


def dimension_rejects(
    spark: SparkSession, source_dir: str, rejects_dir: str | None = None
) -> DataFrame:
    """Write each dimension's rejected rows and count them per extract and missing or conflicting id."""
    archive = Archive(spark, source_dir)

    def write_dimension_rejects(table: Table) -> DataFrame:
        rejects = _write_rejects(
            validate_keys(archive.extracts(table), table), table, rejects_dir
        )
        return rejects.selectExpr(
            f"'{table.name}' AS table_name",
            "extract_date",
            f"{table.id[0]} AS business_id",
            "reject_reason",
            "copies",
        )

    return (
        union_all(
            run_concurrently(
                spark, [partial(write_dimension_rejects, table) for table in DIMENSIONS]
            )
        )
        .groupBy("table_name", "extract_date", "business_id", "reject_reason")
        .agg(F.sum("copies").alias("source_rows"), F.count("*").alias("distinct_rows"))
    )


def price_rejects(
    spark: SparkSession, source_dir: str, rejects_dir: str | None = None
) -> DataFrame:
    """Write and return the distinct price rows with a missing, conflicting or unknown id."""
    archive = Archive(spark, source_dir)
    validated = validate_extracts(
        archive.extracts(PRICE),
        PRICE,
        read_archived_members(archive, (PRODUCT, COMPANY)),
    )
    return _write_rejects(validated, PRICE, rejects_dir).select(
        "extract_date", *PRICE.columns, "reject_reason"
    )


def order_rejects(
    spark: SparkSession, source_dir: str, rejects_dir: str | None = None
) -> DataFrame:
    """Write and return the distinct order rows with an invalid number or an unknown buyer, product or seller."""
    archive = Archive(spark, source_dir)
    validated = validate_extracts(
        archive.extracts(ORDERS), ORDERS, read_archived_members(archive)
    )
    return _write_rejects(validated, ORDERS, rejects_dir).drop("copies")


def weblog_rejects(
    spark: SparkSession, source_dir: str, rejects_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the log lines that are malformed or have an invalid timestamp."""
    lines = rejected(parse_lines(Archive(spark, source_dir).log_lines()))
    folder = rejects_dir or create_scratch_folder(spark, "rejects")
    return overwrite_parquet(
        lines.select("file_name", "line_no", "reject_reason", "line"),
        f"{folder}/weblog_rejects",
    )


def classify_row_outcomes(
    extracts: DataFrame, table: Table, members: MembersProvider
) -> DataFrame:
    """Classify each distinct row as `rejected`, `inserted`, `updated` or `unchanged`, keeping its `copies` count."""
    # After key validation, carry row hashes through the lookup joins instead of the column values.
    tracked_columns = [
        name for name in table.attributes if name not in _NOT_LOADED_COLUMNS
    ]
    validated = validate_keys(extracts, table).withColumns(
        {
            "content": fingerprint(tracked_columns),
            "whole_row": fingerprint([*table.columns, "extract_date"]),
        }
    )
    resolved = resolve_dimension_keys(with_load_time(validated), table, members)
    # Salt rejected rows to avoid partition skew when many of them share an id.
    salt = F.expr("nvl2(reject_reason, whole_row, NULL)")
    history_window = Window.partitionBy(*table.id, "scatter").orderBy("extract_date")
    outcome = (
        F.when(F.isnotnull("reject_reason"), "rejected")
        .when(F.lag("extract_date").over(history_window).isNull(), INSERTED)
        .when(differs_from_previous(["content"], history_window), UPDATED)
        .otherwise(UNCHANGED)
    )
    # Without an explicit repartition, the window would stop Spark from splitting skewed partitions in the upstream join.
    salted = resolved.withColumn("scatter", salt).repartition(*table.id, "scatter")
    return salted.select("extract_date", "copies", outcome.alias("outcome"))


def load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the source rows of each extract as duplicate, rejected, inserted, updated or unchanged."""
    archive = Archive(spark, source_dir)
    members = read_archived_members(archive)
    outcomes = union_all(
        classify_row_outcomes(archive.extracts(table), table, members).withColumn(
            "table_name", F.lit(table.name)
        )
        for table in TABLES
    )
    return outcomes.groupBy("table_name", "extract_date").agg(
        F.expr("sum(copies) AS rows_read"),
        F.expr("sum(copies - 1) AS duplicates"),
        *(
            F.expr(f"count_if(outcome = '{name}') AS {name}")
            for name in ("rejected", INSERTED, UPDATED, UNCHANGED)
        ),
    )
