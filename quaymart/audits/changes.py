"""Change detection between consecutive source extracts.

Each window partition contains the valid rows for one id, with at most one row per extract.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaymart.functions.dates import (
    LOOKBACK_DAYS,
    OPEN_END_DATE,
    date_literal,
    is_recently_updated,
)
from quaymart.functions.rows import (
    changed_columns,
    differs_from_previous,
    fingerprint,
    as_struct,
)
from quaymart.operators.screening import get_valid_rows
from quaymart.operators.sets import union_all
from quaymart.schemas import COMPANY, CUSTOMER, ORDERS, PRODUCT
from quaymart.sources.archive import Archive

_COMPARED_COLUMNS = [name for name in ORDERS.attributes if name != "last_update_dt"]

# The human-readable label column for each dimension.
_LABEL_COLUMNS = {PRODUCT: "description", COMPANY: "name", CUSTOMER: "full_name"}


def with_previous_value(valid_orders: DataFrame, value: Column | str) -> DataFrame:
    """Add `value` from the order's previous valid row as `previous`, and its extract date as `previous_date`."""
    history_window = Window.partitionBy("order_num").orderBy("extract_date")
    return valid_orders.withColumns(
        {
            "previous": F.lag(value).over(history_window),
            "previous_date": F.lag("extract_date").over(history_window),
        }
    )


def order_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per order change between extracts, listing the changed columns."""
    return (
        with_previous_value(
            Archive(spark, source_dir).sound(ORDERS), as_struct(_COMPARED_COLUMNS)
        )
        .filter(F.col("previous") != as_struct(_COMPARED_COLUMNS))
        .select(
            "order_num",
            "extract_date",
            "previous_date",
            changed_columns(_COMPARED_COLUMNS, "previous").alias("changed_columns"),
            F.col("previous.delivery_status").alias("old_status"),
            F.col("delivery_status").alias("new_status"),
        )
    )


def delta_missed_changes(
    spark: SparkSession, source_dir: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Find new and changed orders in the latest extract that the incremental load's update date filter would miss."""
    archive = Archive(spark, source_dir)
    as_of = archive.latest_date(ORDERS)
    orders = get_valid_rows(
        archive.extracts(ORDERS).withColumn("content", fingerprint(_COMPARED_COLUMNS)),
        ORDERS,
    )
    return (
        with_previous_value(orders, "content")
        .filter(F.col("extract_date") == date_literal(as_of))
        .filter(~is_recently_updated(as_of, lookback_days).eqNullSafe(True))
        .filter("previous IS DISTINCT FROM content")
        .selectExpr(
            "order_num",
            "nvl2(previous_date, 'changed', 'new') AS change_type",
            "last_update_dt",
            "previous_date",
        )
    )


def vanished_source_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find dimension members that remain in the mart but have no row, valid or invalid, in the latest extract."""
    archive = Archive(spark, source_dir)
    return union_all(
        archive.current(table)
        .join(
            archive.latest_extract(table).select(*table.id).distinct(),
            list(table.id),
            "left_anti",
        )
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.id[0]} AS business_id",
            "first_seen AS first_loaded",
            "extract_date AS last_loaded",
            f"{label_col} AS label",
        )
        for table, label_col in _LABEL_COLUMNS.items()
    )


def customer_country_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of customer country and location, which the Type 1 dimension overwrites."""
    history_window = Window.partitionBy("do_id").orderBy("extract_date")
    return (
        Archive(spark, source_dir)
        .sound(CUSTOMER)
        .withColumn(
            "moved", differs_from_previous(["country", "location"], history_window)
        )
        .filter("moved")
        .select(
            "do_id",
            F.row_number().over(history_window).alias("version_no"),
            "country",
            "location",
            F.col("extract_date").alias("from_date"),
            F.coalesce(
                F.lead("extract_date").over(history_window), date_literal(OPEN_END_DATE)
            )
            .cast("string")
            .alias("to_date"),
        )
    )
