"""Delivery lead time and order backlog metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaymart.functions.dates import REPORTING_DAY, date_literal
from quaymart.functions.money import zero_if_null, order_amount
from quaymart.functions.orders import IN_PROGRESS_STATUSES, lead_time_days
from quaymart.operators.calendar import FIRST_DAY, day_range
from quaymart.operators.sets import union_all
from quaymart.sources.archive import Archive


def compute_delivery_metrics(orders: DataFrame) -> DataFrame:
    """Compute delivery counts, mean lead time and exact lead time percentiles per seller.

    Percentiles are computed from a histogram of lead times in days, which stays small even for high-volume sellers.
    """
    histogram = (
        orders.filter("seller IS NOT NULL")
        .groupBy("seller", lead_time_days().alias("days"))
        .agg(
            F.count("*").alias("orders"), F.count_if("is_delivered").alias("delivered")
        )
    )
    return (
        histogram.groupBy("seller")
        .agg(
            F.expr("sum(orders) AS order_count"),
            F.expr("sum(delivered) AS delivered_count"),
            F.expr("sum(nvl2(days, 0, delivered)) AS bad_dates"),
            F.expr(
                "sum(days * delivered) / sum(nvl2(days, delivered, NULL)) AS mean_days"
            ),
            F.expr("percentile(days, array(0.5, 0.9), delivered) AS cuts"),
        )
        .selectExpr(
            "* EXCEPT (cuts)", "get(cuts, 0) AS median_days", "get(cuts, 1) AS p90_days"
        )
    )


def seller_delivery_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return delivered order counts and lead time statistics for each seller."""
    return compute_delivery_metrics(Archive(spark, source_dir).current_orders())


def compute_daily_backlog(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the daily count and value of orders that are placed but not yet delivered.

    Each order is modelled as a backlog entry event and an exit event, regardless of how long it
    stays open. The only window runs over the net changes, with one row per day.
    """
    backlog_intervals = (
        orders.filter(
            F.isnotnull("delivered_date")
            | F.col("delivery_status").isin(*IN_PROGRESS_STATUSES)
        )
        .filter(
            "order_date IS NOT NULL AND (delivered_date IS NULL OR delivered_date > order_date)"
        )
        .groupBy("order_date", "delivered_date")
        .agg(F.count("*").alias("orders"), F.sum(order_amount()).alias("amount"))
    )
    events = (
        backlog_intervals.selectExpr(
            "stack(2, order_date, orders, amount, delivered_date, -orders, -amount)"
        )
        .toDF("day", "orders", "amount")
        .filter(F.col("day") <= date_literal(end_date))
        .withColumn("day", F.greatest("day", date_literal(start_date)))
    )
    cumulative_window = Window.orderBy("day")
    return (
        union_all(
            [
                events,
                day_range(orders.sparkSession, start_date, end_date, "day").withColumn(
                    "orders", F.lit(0)
                ),
            ]
        )
        .groupBy("day")
        .agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
        .select(
            F.col("day").alias("backlog_date"),
            F.sum("orders").over(cumulative_window).alias("open_orders"),
            zero_if_null(F.sum("amount").over(cumulative_window)).alias("open_amount"),
        )
    )


def daily_order_backlog(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return the daily order backlog from the start of the calendar through `as_of`."""
    return compute_daily_backlog(
        Archive(spark, source_dir).current_orders(), FIRST_DAY, as_of
    )
