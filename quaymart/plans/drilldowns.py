"""Drill-down queries that return the detail rows and subtotals behind the standard reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.dates import REPORTING_DAY, utc_date, utc_hour_start
from quaymart.functions.money import in_millions, order_amount, order_total
from quaymart.functions.orders import buyer_is_company, is_delivered
from quaymart.functions.web import device
from quaymart.operators.calendar import period_columns, with_calendar
from quaymart.operators.lookups import lookup, with_parties
from quaymart.operators.sets import union_all
from quaymart.plans import reports
from quaymart.plans.mart import Snapshot
from quaymart.plans.publishing import (
    REPORT_VIEWS,
    SALES_TABLES,
    mart_from_archive,
    publish,
)
from quaymart.schemas import ORDERS, PRODUCT
from quaymart.sources.archive import Archive


def published_reports(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Publish the report views and return the column names and row count of each."""
    publish(
        mart_from_archive(spark, source_dir, as_of, SALES_TABLES), as_of, REPORT_VIEWS
    )
    views = {name: spark.table(name) for name in REPORT_VIEWS}
    return union_all(
        view.agg(
            F.lit(name).alias("view_name"),
            F.lit(",".join(view.columns)).alias("column_names"),
            F.count("*").alias("row_count"),
        )
        for name, view in views.items()
    )


def agent_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each user agent in the log with its hit count and parsed device."""
    agent_counts = (
        Archive(spark, source_dir)
        .hits()
        .groupBy("agent")
        .agg(F.count("*").alias("hit_count"))
    )
    return agent_counts.withColumn("used_device", device())


def device_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count hits per device, including devices outside the report's top N."""
    return reports.hits_by_device(Archive(spark, source_dir).hits())


def leading_devices(
    spark: SparkSession, source_dir: str, limit: int = reports.TOP_DEVICES
) -> DataFrame:
    """Compute the top devices report from the raw log files, for reconciliation with the loaded web log."""
    return reports.top_devices(Archive(spark, source_dir).hits(), limit)


def hit_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each hit's timestamp with its UTC hour, date and calendar periods."""
    hits = (
        Archive(spark, source_dir)
        .hits()
        .select("file_name", "line_no", "time", "tz_offset")
    )
    dated_hits = hits.withColumns(
        {"hour_start": utc_hour_start("time"), "log_date": utc_date("time")}
    )
    return dated_hits.withColumns(period_columns(F.col("log_date")))


def login_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every company and customer with the login and country used to attribute hits."""
    return Archive(spark, source_dir).current_parties()


def party_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the hits that each company and customer contributes to its country's total."""
    archive = Archive(spark, source_dir)
    return reports.hits_by_party(archive.hits(), archive.current_parties())


def country_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count hits per country."""
    archive = Archive(spark, source_dir)
    return reports.hits_by_country(archive.hits(), archive.current_parties())


def reported_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the country that the product report filters on but omits from its output."""
    archive = Archive(spark, source_dir)
    return reports.most_active_country(archive.hits(), archive.current_parties())


def order_type_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each distinct raw order type with the buyer type it maps to in the load and in the reports."""

    def classify_buyer(lenient: bool) -> Column:
        is_company = buyer_is_company(lenient)
        return F.coalesce(
            F.when(is_company, "company").when(~is_company, "customer"),
            F.lit("unknown"),
        )

    order_types = (
        Archive(spark, source_dir)
        .extracts(ORDERS)
        .groupBy("order_type")
        .agg(F.count("*").alias("row_count"))
    )
    return order_types.withColumns(
        {
            "buyer_in_load": classify_buyer(lenient=False),
            "buyer_in_reports": classify_buyer(lenient=True),
        }
    )


def order_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each current order's amount as a double, as the decimal used for aggregation, and in millions."""
    return (
        Archive(spark, source_dir)
        .current(ORDERS)
        .select(
            "order_num",
            order_total().alias("total_amount"),
            order_amount().alias("amount"),
            in_millions(order_amount(), 38).alias("amount_in_million"),
        )
    )


def order_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each current order's product, buyer and seller, and the country it is attributed to."""
    archive = Archive(spark, source_dir)
    orders = archive.current(ORDERS).withColumn(
        "buyer_is_company", buyer_is_company(lenient=True)
    )
    enriched_orders = lookup(
        with_parties(orders, archive.current_parties()),
        archive.current(PRODUCT),
        "prod_id",
    )
    return enriched_orders.select(
        "order_num",
        "description",
        "buyer_name",
        "buyer_country",
        "seller_name",
        "seller_country",
        "country",
    )


def _load_sales_mart(
    spark: SparkSession, source_dir: str, weblog: bool = False
) -> Snapshot:
    return mart_from_archive(spark, source_dir, REPORTING_DAY, SALES_TABLES, weblog)


def orders_in_monthly_report(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return the fact rows aggregated by the monthly report."""
    orders = reports.delivered_last_year(
        _load_sales_mart(spark, source_dir).orders_of_year(as_of.year - 1), as_of
    )
    return orders.select("order_num", "order_date", "total_amount")


def order_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the calendar periods of each fact row. Orders dated outside the calendar belong to no period."""
    snapshot = _load_sales_mart(spark, source_dir)
    orders_with_periods = with_calendar(
        snapshot.table(ORDERS), snapshot.calendar(), "order_date"
    )
    return orders_with_periods.select(
        "order_num",
        "order_date",
        "month_ky",
        "month_desc",
        "quarter_ky",
        "half_year_ky",
        "year_ky",
    )


def exact_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return delivered sales per month across all years, without rounding to millions."""
    snapshot = _load_sales_mart(spark, source_dir)
    return reports.sales_by_month(
        snapshot.table(ORDERS).filter(is_delivered()), snapshot.calendar()
    )


def exact_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return delivered sales per product across all countries, without rounding to millions."""
    snapshot = _load_sales_mart(spark, source_dir)
    return reports.sales_by_product(
        snapshot.table(ORDERS).filter(is_delivered()), snapshot.table(PRODUCT)
    )


def orders_in_reported_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the fact rows for the country with the most hits, regardless of delivery status."""
    snapshot = _load_sales_mart(spark, source_dir, weblog=True)
    orders = reports.filter_to_most_active_country(
        snapshot.table(ORDERS), snapshot.parties(), snapshot.hits()
    )
    return orders.select(
        "order_num", "prod_id", "delivery_status", "total_amount", "country"
    )


def order_journal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all current orders sorted by date and order number, for reconciliation with accounting records."""
    orders = Archive(spark, source_dir).current(ORDERS)
    entries = orders.select(
        "order_date", "order_num", "delivery_status", order_amount().alias("amount")
    )
    return entries.orderBy(F.asc_nulls_last("order_date"), "order_num")
