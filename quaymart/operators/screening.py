"""Key validation and deduplication for extracts.

A row is *valid* if its id is not null and no different row in the same extract has that id.
Exact duplicates count once. The *current* row for an id is its most recently extracted valid row.

Only aggregates and joins are used. Duplicates are combined before the shuffle and no task needs
all the rows for an id, so heavy skew towards one id, or towards null, is harmless.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.functions.rows import all_not_null, fingerprint
from quaymart.operators.id_sets import IdSet
from quaymart.schemas import Table


def distinct_rows(extracts: DataFrame, table: Table) -> DataFrame:
    """Deduplicate rows within each extract, adding the occurrence count as `copies`."""
    return extracts.groupBy(*table.columns, "extract_date").agg(
        F.count("*").alias("copies")
    )


def find_null_or_duplicate_ids(extracts: DataFrame, table: Table) -> IdSet:
    """Return the ids that are null or duplicated within an extract. The table must have a single id column."""
    (id_column,) = table.id
    return IdSet(
        extracts.groupBy(id_column, "extract_date")
        .count()
        .filter(f"count > 1 OR {id_column} IS NULL"),
        id_column,
    )


def validate_keys(
    extracts: DataFrame, table: Table, ids_to_check: IdSet | None = None
) -> DataFrame:
    """Return the distinct rows with a `reject_reason`: null_key, duplicate_key, or null for a valid row.

    Given `ids_to_check` from `find_null_or_duplicate_ids`, only rows with those ids are shuffled, since all
    others are already unique. The extracts are then scanned twice, so they should be materialized.
    """
    if ids_to_check is None:
        return _flag_key_violations(extracts, table)
    # Adding zero turns -0.0 into 0.0, as grouping does.
    column_exprs = (
        f"{name} + 0d AS {name}" if table.schema[name] == "double" else name
        for name in table.columns
    )
    unique_rows = ids_to_check.drop(extracts).selectExpr(
        *column_exprs, "extract_date", "1L AS copies", "string(NULL) AS reject_reason"
    )
    return unique_rows.unionByName(
        _flag_key_violations(ids_to_check.keep(extracts), table)
    )


def _flag_key_violations(extracts: DataFrame, table: Table) -> DataFrame:
    deduplicated = distinct_rows(extracts, table)
    group_keys = [*table.id, "extract_date"]
    # Testing `copies` instead of counting rows, and using a null-safe join, gives both sides of
    # the join the same subplan. Spark then scans and deduplicates the extract only once.
    conflicts = (
        deduplicated.groupBy(*group_keys)
        .agg(F.expr("sum(copies) > max(copies) AS clashing"))
        .filter("clashing")
    )
    join_condition = F.expr(
        " AND ".join(f"own.{name} <=> clash.{name}" for name in group_keys)
    )
    reason = F.when(~all_not_null(table.id), "null_key").when(
        F.col("clashing"), "duplicate_key"
    )
    return (
        deduplicated.alias("own")
        .join(conflicts.alias("clash"), join_condition, "left")
        .select("own.*", "clashing")
        .withColumn("reject_reason", reason)
        .drop("clashing")
    )


def reject_where(validated: DataFrame, **conditions: Column) -> DataFrame:
    """Set `reject_reason` to the name of the first matching condition, unless the row is already rejected."""
    reasons = [F.when(condition, reason) for reason, condition in conditions.items()]
    return validated.withColumn("reject_reason", F.coalesce("reject_reason", *reasons))


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter("reject_reason IS NULL").drop("reject_reason", "copies")


def rejected(validated: DataFrame) -> DataFrame:
    return validated.filter("reject_reason IS NOT NULL")


def get_valid_rows(extracts: DataFrame, table: Table) -> DataFrame:
    """Return the rows that `validate_keys` accepts, for jobs that don't need the rejected rows.

    Rows are compared by fingerprint, so only the columns used downstream are shuffled. Fingerprints
    are compared only within one id and extract, so a hash collision hides a conflict once in 2**64.
    Columns that the caller has derived from the table's columns are passed through.
    """
    group_keys = [*table.id, "extract_date"]
    value_columns = [
        name for name in extracts.columns if name not in (*group_keys, *table.ignored)
    ]
    return (
        extracts.filter(all_not_null(table.id))
        .withColumn("fingerprint", fingerprint(table.attributes))
        .groupBy(*group_keys)
        .agg(
            F.expr("min(fingerprint) = max(fingerprint) AS is_sound"),
            *(F.expr(f"first({name}) AS {name}") for name in value_columns),
        )
        .filter("is_sound")
        .drop("is_sound")
    )


def latest_per_id(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Return the latest row for each id by `extract_date`, with the id's earliest extract date as `first_seen`.

    The result can be unioned with more rows and passed in again.
    """
    columns = df.columns
    first_seen_expr = (
        "coalesce(first_seen, extract_date)"
        if "first_seen" in columns
        else "extract_date"
    )
    value_columns = [
        name
        for name in columns
        if name not in (*id_columns, "extract_date", "first_seen")
    ]
    return df.groupBy(*id_columns).agg(
        *(F.expr(f"max_by({name}, extract_date) AS {name}") for name in value_columns),
        F.expr("max(extract_date) AS extract_date"),
        F.expr(f"min({first_seen_expr}) AS first_seen"),
    )


def current_rows(extracts: DataFrame, table: Table) -> DataFrame:
    return latest_per_id(get_valid_rows(extracts, table), table.id)
