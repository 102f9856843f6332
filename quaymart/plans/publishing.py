"""Expose the mart to Spark SQL as session-scoped temporary views. For persistent views, see `catalog_views`."""

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quaymart.functions.dates import REPORTING_DAY, start_of_day
from quaymart.operators.calendar import build_calendar
from quaymart.plans import reports
from quaymart.plans.loading import backfill
from quaymart.plans.mart import Snapshot, open_mart
from quaymart.plans.reports import (
    MONTHLY_SALES_VIEW,
    POPULAR_PRODUCTS_VIEW,
    TOP_DEVICES_VIEW,
)
from quaymart.schemas import DIMENSIONS, ORDERS, PRICE, PRODUCT, TABLES, Table
from quaymart.session import run_concurrently
from quaymart.sources.archive import Archive

REPORT_VIEWS = (TOP_DEVICES_VIEW, MONTHLY_SALES_VIEW, POPULAR_PRODUCTS_VIEW)

SALES_TABLES = (*DIMENSIONS, ORDERS)

# Example ad hoc query that joins mart tables with a report view.
DEPARTMENT_OVERVIEW_SQL = """
    WITH sold AS (
        SELECT o.prod_key, count(*) AS orders, sum(try_cast(o.total_amount AS decimal(38,4))) AS sales
        FROM fact_orders o JOIN dim_calendar d ON d.id = o.order_date
        WHERE o.delivery_status = 'Delivered' AND d.year_ky = :year
        GROUP BY o.prod_key
    ), offered AS (
        SELECT prod_key, count(*) AS offers FROM fact_price
        WHERE from_date <= :as_of AND :as_of < to_date
        GROUP BY prod_key
    )
    SELECT p.department,
           count(*) AS products,
           coalesce(sum(offered.offers), 0) AS current_offers,
           coalesce(sum(sold.orders), 0) AS orders_last_year,
           sum(sold.sales) AS sales_last_year,
           count(popular.prod_id) AS products_sold_in_top_country
    FROM dim_product p
    LEFT JOIN sold USING (prod_key)
    LEFT JOIN offered USING (prod_key)
    LEFT JOIN v_popular_products popular ON popular.prod_id = p.prod_id
    GROUP BY p.department
"""


def get_view_builders(
    snapshot: Snapshot, as_of: date
) -> dict[str, Callable[[], DataFrame]]:
    """Map each view name to a function that builds its DataFrame."""
    return {
        **{f"dim_{table.name}": partial(snapshot.table, table) for table in DIMENSIONS},
        **{
            f"fact_{table.name}": partial(snapshot.table, table)
            for table in (PRICE, ORDERS)
        },
        "dim_calendar": snapshot.calendar,
        "web_log": snapshot.hits,
        **{
            f"rejects_{table.name}": partial(snapshot.rejects, table)
            for table in TABLES
        },
        "rejects_weblog": snapshot.rejected_lines,
        "run_log": snapshot.run_log,
        TOP_DEVICES_VIEW: lambda: reports.top_devices(snapshot.hits()),
        MONTHLY_SALES_VIEW: lambda: reports.monthly_sales(
            snapshot.orders_of_year(as_of.year - 1), snapshot.calendar(), as_of
        ),
        POPULAR_PRODUCTS_VIEW: lambda: reports.popular_products(
            snapshot.table(ORDERS),
            snapshot.table(PRODUCT),
            snapshot.parties(),
            snapshot.hits(),
        ),
    }


def publish(
    snapshot: Snapshot, as_of: date, view_names: Iterable[str] | None = None
) -> None:
    """Create or replace the mart's temporary views listed in `view_names`, or all of them by default."""
    builders = get_view_builders(snapshot, as_of)
    selected_names = list(view_names or builders)
    for name, df in zip(
        selected_names,
        run_concurrently(snapshot.spark, map(builders.get, selected_names)),
        strict=True,
    ):
        df.createOrReplaceTempView(name)


def run_sql(
    snapshot: Snapshot, statement: str, as_of: date, parameters: dict | None = None
) -> DataFrame:
    """Run an ad hoc query against the views, binding `parameters` to its `:name` markers.

    The statement is wrapped in a subquery, so DDL and data-modifying statements fail.
    """
    publish(snapshot, as_of)
    return snapshot.spark.sql(
        f"SELECT * FROM (\n{statement.strip().rstrip(';')}\n)", args=parameters
    )


def mart_from_archive(
    spark: SparkSession,
    source_dir: str,
    as_of: date,
    tables: tuple[Table, ...] = TABLES,
    weblog: bool = True,
) -> Snapshot:
    """Load a scratch mart from an archive. Use `tables` and `weblog` to skip data that a report doesn't read."""
    archive = Archive(spark, source_dir)
    mart = open_mart(spark)
    run_time = start_of_day(as_of)
    load_tasks = []
    if tables:
        load_tasks.append(lambda: backfill(mart, archive, tables))
        load_tasks.append(
            lambda: mart.calendar.replace(build_calendar(spark, run_time), batch_id=1)
        )
    if weblog:
        load_tasks.append(lambda: mart.weblog.load(archive.log_lines(), run_time))
    run_concurrently(spark, load_tasks)
    return mart.snapshot()


def _publish_and_read_view(
    snapshot: Snapshot, view_name: str, as_of: date
) -> DataFrame:
    publish(snapshot, as_of, [view_name])
    return snapshot.spark.table(view_name)


def report_top_devices(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Load the web log and publish the top five devices by hit count."""
    return _publish_and_read_view(
        mart_from_archive(spark, source_dir, as_of, tables=()), TOP_DEVICES_VIEW, as_of
    )


def report_monthly_sales(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Load the orders and publish monthly delivered sales for the calendar year before `as_of`."""
    snapshot = mart_from_archive(spark, source_dir, as_of, SALES_TABLES, weblog=False)
    return _publish_and_read_view(snapshot, MONTHLY_SALES_VIEW, as_of)


def report_popular_products(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Load the orders and web log, and publish product sales in the country with the most hits."""
    snapshot = mart_from_archive(spark, source_dir, as_of, SALES_TABLES)
    return _publish_and_read_view(snapshot, POPULAR_PRODUCTS_VIEW, as_of)


def adhoc_mart_sql(
    spark: SparkSession,
    source_dir: str,
    statement: str = DEPARTMENT_OVERVIEW_SQL,
    as_of: date = REPORTING_DAY,
) -> DataFrame:
    """Load the full mart and run an ad hoc query, which may use `:as_of` and `:year` (the previous year)."""
    snapshot = mart_from_archive(spark, source_dir, as_of)
    return run_sql(snapshot, statement, as_of, {"as_of": as_of, "year": as_of.year - 1})
