"""Reconcile the order fact with the source to find gaps caused by unknown parties or products."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaymart.audits.rejects import read_archived_members
from quaymart.functions.dates import month_key
from quaymart.functions.money import to_money, zero_if_null, order_total
from quaymart.operators.lookups import resolve_order_keys
from quaymart.operators.merges import with_load_time
from quaymart.schemas import ORDERS
from quaymart.sources.archive import Archive


def _read_valid_orders(archive: Archive) -> DataFrame:
    """Read orders that pass key validation, setting `accepted_on` to `extract_date` if the load accepts them."""
    valid_orders = with_load_time(archive.sound(ORDERS)).withColumn(
        "reject_reason", F.lit(None).cast("string")
    )
    resolved = resolve_order_keys(valid_orders, read_archived_members(archive))
    return resolved.withColumn(
        "accepted_on", F.expr("IF(reject_reason IS NULL, extract_date, NULL)")
    )


def order_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile source and fact per order month: missing orders, stale orders and total amounts."""
    per_order = (
        _read_valid_orders(Archive(spark, source_dir))
        .groupBy("order_num")
        .agg(
            F.max("extract_date").alias("source_day"),
            F.max("accepted_on").alias("fact_day"),
            F.max_by("order_date", "extract_date").alias("order_date"),
            to_money(F.max_by("total_amount", "extract_date")).alias("source_amount"),
            to_money(F.max_by(order_total(), "accepted_on")).alias("fact_amount"),
        )
    )
    return per_order.groupBy(month_key("order_date").alias("month_ky")).agg(
        F.count("*").alias("source_orders"),
        F.expr("count_if(fact_day IS NULL) AS missing_orders"),
        F.expr("count_if(fact_day < source_day) AS stale_orders"),
        zero_if_null(F.sum("source_amount")).alias("source_total"),
        zero_if_null(F.sum("fact_amount")).alias("mart_total"),
    )


def late_dimension_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return initially rejected orders and the date, if any, they were accepted from a later extract."""
    return (
        _read_valid_orders(Archive(spark, source_dir))
        .withColumn(
            "accepted_on", F.min("accepted_on").over(Window.partitionBy("order_num"))
        )
        .filter("accepted_on IS NULL OR extract_date < accepted_on")
        .groupBy("order_num", "accepted_on")
        .agg(
            F.min("extract_date").alias("first_refused"), F.count("*").alias("refusals")
        )
        .select("order_num", "first_refused", "accepted_on", "refusals")
        .withColumn("wait_days", F.datediff("accepted_on", "first_refused"))
    )
