"""Merge a batch into a stored table, either as an upsert (SCD type 1) or with history (SCD type 2).

Both union the batch with the stored rows and process each id's rows in time order, so matching,
change detection and surrogate key assignment share a single shuffle. A batch may contain any number of
extracts, each with at most one row per id, which also bounds the number of rows per id in a task.

Both return the merged table with an `action` column, and neither deletes rows.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaymart.functions.dates import OPEN_END_DATE, timestamp_ntz_literal, date_literal
from quaymart.functions.rows import differs_from_previous
from quaymart.operators.keys import (
    KEY_BUCKET_COLUMN,
    KeySequence,
    assign_surrogate_keys,
    partition_by_key_bucket,
)
from quaymart.operators.sets import union_all

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def with_load_time(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add the audit timestamp `loaded_at`: `run_time` if given, otherwise midnight on the extract date."""
    load_time = (
        timestamp_ntz_literal(run_time)
        if run_time
        else F.col("extract_date").cast("timestamp_ntz")
    )
    return df.withColumn("loaded_at", load_time)


def merge_overwriting(
    stored: DataFrame,
    batch: DataFrame,
    id_columns: Sequence[str],
    tracked: Sequence[str],
    keys: KeySequence,
) -> DataFrame:
    """Upsert a batch into an SCD type 1 dimension or a fact table: insert new ids and overwrite changed rows.

    A row's key and `rcd_insert_dt` never change. `rcd_update_dt` is updated only when a `tracked`
    column changes, so reloading a batch is idempotent. Columns missing from the batch keep their values.
    """
    id_window = Window.partitionBy(KEY_BUCKET_COLUMN, *id_columns).orderBy(
        F.asc_nulls_first("loaded_at")
    )
    running_window = id_window.rowsBetween(Window.unboundedPreceding, 0)
    history = partition_by_key_bucket(
        union_all([stored, batch]), id_columns
    ).withColumns(
        {
            "changed_at": F.when(
                differs_from_previous(tracked, id_window), F.col("loaded_at")
            ),
            "is_last": F.lead("loaded_at").over(id_window).isNull(),
        }
    )
    latest_rows = history.withColumns(
        {
            **{
                name: F.first(name).over(running_window)
                for name in stored.columns
                if name not in batch.columns
            },
            "rcd_insert_dt": F.first(F.coalesce("rcd_insert_dt", "loaded_at")).over(
                running_window
            ),
            "changed_at": F.max("changed_at").over(running_window),
        }
    ).filter("is_last")
    action = (
        F.when(F.isnull(keys.column), INSERTED)
        .when(F.isnull("changed_at"), UNCHANGED)
        .otherwise(UPDATED)
    )
    merged = latest_rows.withColumns(
        {"action": action, "rcd_update_dt": F.coalesce("changed_at", "rcd_update_dt")}
    )
    return assign_surrogate_keys(merged, keys, id_columns).selectExpr(
        *stored.columns, "action"
    )


def merge_scd2(
    stored: DataFrame,
    batch: DataFrame,
    id_columns: Sequence[str],
    tracked: Sequence[str],
    keys: KeySequence | None = None,
) -> DataFrame:
    """Merge a batch into an SCD type 2 table: close changed versions and insert new ones.

    A version is valid from `from_date` (inclusive) to `to_date` (exclusive). Each batch row supplies
    its effective date as `from_date`. Rows dated on or before the start of the open version are
    ignored, so no version has an empty validity period and reruns are idempotent.
    """
    open_end = date_literal(OPEN_END_DATE)
    is_open = F.col("to_date") == open_end
    id_window = Window.partitionBy(KEY_BUCKET_COLUMN, *id_columns).orderBy("from_date")
    full_window = id_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    versions = (
        partition_by_key_bucket(union_all([stored.filter(is_open), batch]), id_columns)
        .withColumn(
            "open_since", F.max(F.when(is_open, F.col("from_date"))).over(full_window)
        )
        .filter(is_open | F.expr("open_since IS NULL OR from_date > open_since"))
        .withColumn("is_version", differs_from_previous(tracked, id_window))
        .filter("is_version")
    )
    next_from_date = F.lead("from_date").over(id_window)
    next_loaded_at = F.lead("loaded_at").over(id_window)
    versions = versions.withColumns(
        {
            "to_date": F.coalesce(next_from_date, open_end),
            "rcd_insert_dt": F.coalesce("rcd_insert_dt", "loaded_at"),
            "rcd_update_dt": F.coalesce(next_loaded_at, "rcd_update_dt", "loaded_at"),
            "action": F.when(F.isnull("to_date"), INSERTED)
            .when(next_from_date.isNull(), UNCHANGED)
            .otherwise(UPDATED),
        }
    )
    if keys:
        versions = assign_surrogate_keys(versions, keys, [*id_columns, "from_date"])
    closed = stored.filter(~is_open).withColumn("action", F.lit(UNCHANGED))
    return versions.selectExpr(*closed.columns).unionByName(closed)
