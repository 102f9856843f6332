"""Forecast daily order volume per department.

Each daily forecast is the department's weekly level multiplied by that weekday's share of orders. The
level is an exponentially weighted mean of full weeks, so weekly seasonality doesn't affect it. Weekday
shares are shrunk towards the marketplace-wide shares, most strongly for departments with few orders.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.dates import date_literal
from quaymart.schemas import PRODUCT
from quaymart.sources.archive import Archive
from quaymart.sources.scratch import materialize

FORECAST_FROM = date(2022, 5, 30)
HORIZON_DAYS = 28

# Weight of each week relative to the following week.
WEEKLY_DECAY = 0.7

# Weight of the marketplace-wide weekday prior, as a pseudo-count of orders.
PRIOR_ORDERS = 2000


def count_daily_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    departments = products.filter("department IS NOT NULL").select(
        "prod_id", "department"
    )
    return (
        orders.filter("order_date IS NOT NULL")
        .groupBy("prod_id", "order_date")
        .count()
        .join(departments, "prod_id")
        .groupBy("department", "order_date")
        .agg(F.sum("count").alias("orders"))
    )


def forecast_orders(
    history: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Return `predicted_orders` per department and `forecast_date`, based on daily orders before `start_date`."""
    start = date_literal(start_date)
    training_data = history.filter(F.col("order_date") < start).withColumns(
        {
            "weekday": F.weekday("order_date"),
            "weeks_ago": F.floor((F.datediff(start, "order_date") - 1) / 7),
        }
    )
    # Weeks without orders have no rows, so sum the weights with the closed-form geometric series.
    total_weight = (
        f"(1 - pow({WEEKLY_DECAY}, max(weeks_ago) + 1)) / (1 - {WEEKLY_DECAY})"
    )
    levels = training_data.groupBy("department").agg(
        F.expr(
            f"sum(orders * pow({WEEKLY_DECAY}, weeks_ago)) / ({total_weight}) AS weekly_level"
        ),
        F.sum("orders").alias("own_orders"),
        _sum_orders_by_weekday().alias("own"),
    )
    overall_counts = training_data.select(
        _sum_orders_by_weekday().alias("counts"), F.sum("orders").alias("total")
    )
    overall_shares = overall_counts.selectExpr(
        "transform(counts, orders -> orders / total)"
    ).scalar()

    weekday = F.weekday("forecast_date")
    share = (F.get("own", weekday) + PRIOR_ORDERS * F.get("overall", weekday)) / (
        F.col("own_orders") + PRIOR_ORDERS
    )
    return (
        levels.withColumn("overall", overall_shares)
        .withColumn(
            "forecast_date",
            F.explode(
                F.sequence(
                    start, date_literal(start_date + timedelta(horizon_days - 1))
                )
            ),
        )
        .select(
            "department",
            "forecast_date",
            (F.col("weekly_level") * share).alias("predicted_orders"),
        )
    )


def _sum_orders_by_weekday() -> Column:
    return F.array(
        *(F.expr(f"sum(IF(weekday = {weekday}, orders, 0))") for weekday in range(7))
    )


def demand_forecast(
    spark: SparkSession,
    source_dir: str,
    start_date: date = FORECAST_FROM,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return predicted and actual daily orders per department for `horizon_days` from `start_date`."""
    archive = Archive(spark, source_dir)
    history = materialize(
        count_daily_orders(archive.current_orders(), archive.current(PRODUCT))
    )
    actuals = history.withColumnRenamed("order_date", "forecast_date")
    return (
        forecast_orders(history, start_date, horizon_days)
        .join(actuals, ["department", "forecast_date"], "left")
        .selectExpr(
            "department",
            "forecast_date",
            "coalesce(orders, 0) AS actual_orders",
            "predicted_orders",
        )
    )
