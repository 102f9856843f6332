"""Build the mart's three standard reports from its tables."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.functions.dates import between_dates
from quaymart.functions.money import in_millions, to_money
from quaymart.functions.orders import buyer_is_company, is_delivered
from quaymart.functions.web import device
from quaymart.operators.calendar import with_calendar
from quaymart.operators.lookups import prepare_for_skew_join, with_parties

TOP_DEVICES = 5

TOP_DEVICES_VIEW = "v_top_devices"
MONTHLY_SALES_VIEW = "v_monthly_sales"
POPULAR_PRODUCTS_VIEW = "v_popular_products"


def hits_by_device(hits: DataFrame) -> DataFrame:
    return hits.groupBy(device().alias("used_device")).agg(
        F.count("*").alias("login_count")
    )


def top_devices(hits: DataFrame, limit: int = TOP_DEVICES) -> DataFrame:
    """Return the devices with the most hits, regardless of status or user. Ties are broken by ascending name."""
    return (
        hits_by_device(hits).orderBy(F.desc("login_count"), "used_device").limit(limit)
    )


def delivered_last_year(orders: DataFrame, as_of: date) -> DataFrame:
    """Return delivered orders placed in the calendar year before `as_of`. Both predicates are pushed down."""
    year = as_of.year - 1
    return orders.filter(
        is_delivered()
        & between_dates("order_date", date(year, 1, 1), date(year, 12, 31))
    )


def sales_by_month(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    return (
        with_calendar(orders, calendar, "order_date")
        .groupBy(
            "month_end_date",
            "month_ky",
            F.expr("year_ky || ' ' || month_desc AS month"),
        )
        .agg(F.sum(to_money(F.col("total_amount"))).alias("sales"))
    )


def monthly_sales(orders: DataFrame, calendar: DataFrame, as_of: date) -> DataFrame:
    """Return the previous calendar year's delivered sales per month, in millions. Months with none are omitted."""
    return (
        sales_by_month(delivered_last_year(orders, as_of), calendar)
        .withColumn("monthly_sales_in_million", in_millions(F.col("sales"), 10))
        .drop("sales")
        .orderBy("month_ky")
    )


def hits_by_login(hits: DataFrame) -> DataFrame:
    return hits.groupBy(F.col("username").alias("login_name")).agg(
        F.count("*").alias("hit_count")
    )


def hits_by_party(hits: DataFrame, parties: DataFrame) -> DataFrame:
    """Return hit counts for parties whose login appears in the log. A shared login's hits count for each party.

    Hits are aggregated before the join, so a high-traffic login contributes only one row to it.
    """
    return parties.join(prepare_for_skew_join(hits_by_login(hits)), "login_name")


def hits_by_country(hits: DataFrame, parties: DataFrame) -> DataFrame:
    return (
        hits_by_party(hits, parties)
        .groupBy("country")
        .agg(F.sum("hit_count").alias("hit_count"), F.count("*").alias("party_count"))
    )


def country_sort_order() -> list[Column]:
    return [F.desc("hit_count"), F.asc_nulls_last("country")]


def most_active_country(hits: DataFrame, parties: DataFrame) -> DataFrame:
    return (
        hits_by_country(hits, parties)
        .orderBy(*country_sort_order())
        .limit(1)
        .select("country")
    )


def filter_to_most_active_country(
    orders: DataFrame, parties: DataFrame, hits: DataFrame
) -> DataFrame:
    """Return orders from the country with the most hits, or no rows if that country is null."""
    enriched_df = with_parties(
        orders.withColumn("buyer_is_company", buyer_is_company(lenient=True)), parties
    )
    top_country_df = most_active_country(hits, parties)
    return enriched_df.join(F.broadcast(top_country_df), "country", "left_semi")


def sales_by_product(orders: DataFrame, products: DataFrame) -> DataFrame:
    sales = orders.groupBy("prod_id").agg(
        F.sum(to_money(F.col("total_amount"))).alias("sales")
    )
    return sales.join(products, "prod_id", "left").select(
        "prod_id", "description", "sales"
    )


def popular_products(
    orders: DataFrame, products: DataFrame, parties: DataFrame, hits: DataFrame
) -> DataFrame:
    """Return all-time delivered sales per product in the most active country, in millions."""
    top_country_orders = filter_to_most_active_country(
        orders.filter(is_delivered()), parties, hits
    )
    return sales_by_product(top_country_orders, products).select(
        "prod_id",
        "description",
        in_millions(F.col("sales"), 38).alias("total_sales_inmillion"),
    )
