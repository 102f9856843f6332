"""Publish a mart as persistent catalog views that are refreshed after each load.

Each view reads the Parquet directories that make up a table as of the last completed batch. No data is
copied, and readers need neither session setup nor this library. The mart records the namespaces it is
published to, and each completed load repoints the views at its own directories.
"""

import re
from datetime import date
from functools import partial
from threading import Lock

from quaymart.functions.dates import REPORTING_DAY
from quaymart.functions.money import MONEY_TYPE
from quaymart.functions.orders import DELIVERED, PURCHASE
from quaymart.functions.text import quote_identifier, sql_string_literal
from quaymart.functions.web import DEVICE_PATTERN, UNKNOWN_DEVICE
from quaymart.plans.mart import Mart, month_partitions_for_year
from quaymart.plans.reports import (
    MONTHLY_SALES_VIEW,
    POPULAR_PRODUCTS_VIEW,
    TOP_DEVICES,
    TOP_DEVICES_VIEW,
)
from quaymart.schemas import DIMENSIONS, ORDERS, PRICE, TABLES
from quaymart.session import run_concurrently
from quaymart.sources.files import Folder
from quaymart.sources.outputs import prepare_output_path

_PUBLISHED_DIR = "published"

# Serializes view refreshes, since loads of different tables may finish concurrently.
_PUBLISH_LOCK = Lock()


def publish_to_catalog(mart: Mart, namespace: str, as_of: date | None = None) -> None:
    """Publish table, report and audit views to `namespace`, `<namespace>_reports` and `<namespace>_audit`.

    The monthly report covers the year before `as_of`, which defaults to the latest loaded date.
    Publishing is idempotent. The views persist for as long as the session's catalog does.
    """
    if not re.fullmatch(r"[A-Za-z]\w*", namespace, re.ASCII):
        raise ValueError(f"{namespace!r} is not a plain name for a namespace")
    prepare_output_path(mart.spark, f"{mart.path}/{_PUBLISHED_DIR}/{namespace}")
    folder = Folder(mart.spark, mart.path)
    # Create the directory up front so the run log view shows the first batch even if it never completes.
    folder.create("run_log")
    folder.write_json(
        f"{_PUBLISHED_DIR}/{namespace}", {"as_of": as_of and as_of.isoformat()}
    )
    refresh_published_views(mart)


def refresh_published_views(mart: Mart) -> None:
    """Point the mart's published views, if any, at its last completed batch."""
    folder = Folder(mart.spark, mart.path)
    for namespace in folder.names(_PUBLISHED_DIR):
        as_of = folder.read_json(f"{_PUBLISHED_DIR}/{namespace}")["as_of"]
        with _PUBLISH_LOCK:
            batch_id = mart.snapshot().batch_id
            loaded_dates = [
                mart.table(table).notes(batch_id).get("as_of") for table in TABLES
            ]
            report_date = date.fromisoformat(
                as_of
                or max(filter(None, loaded_dates), default=REPORTING_DAY.isoformat())
            )
            _create_views(mart, namespace, _table_views(mart, batch_id))
            _create_views(mart, f"{namespace}_audit", _audit_views(mart, batch_id))
            _create_views(
                mart,
                f"{namespace}_reports",
                _report_views(quote_identifier(namespace), report_date.year - 1),
            )


def _create_views(mart: Mart, namespace: str, views: dict[str, str]) -> None:
    # Give the namespace its own empty location so that dropping it can never delete data.
    location = sql_string_literal(
        f"{Folder(mart.spark, mart.path).full_path}/namespaces/{namespace}"
    )
    mart.spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(namespace)} LOCATION {location}"
    )

    def create_or_alter_view(view: str, query: str) -> None:
        # Avoid CREATE OR REPLACE: it drops the view first, so a concurrent reader could find it missing.
        command = "ALTER" if mart.spark.catalog.tableExists(view) else "CREATE"
        mart.spark.sql(f"{command} VIEW {view} AS {query}")

    run_concurrently(
        mart.spark,
        [
            partial(
                create_or_alter_view, f"{quote_identifier(namespace)}.{view}", query
            )
            for view, query in views.items()
        ],
    )


def _table_views(mart: Mart, batch_id: int) -> dict[str, str]:
    return {
        **{
            f"dim_{table.name}": mart.table(table).as_sql(batch_id)
            for table in DIMENSIONS
        },
        **{
            f"fact_{table.name}": mart.table(table).as_sql(batch_id)
            for table in (PRICE, ORDERS)
        },
        "web_log": mart.weblog.hits_sql(batch_id),
        "dim_calendar": mart.calendar.as_sql(batch_id),
    }


def _audit_views(mart: Mart, batch_id: int) -> dict[str, str]:
    return {
        **{
            f"rejects_{table.name}": mart.rejects(table).as_sql(batch_id)
            for table in TABLES
        },
        "rejects_weblog": mart.weblog.rejects_sql(batch_id),
        "run_log": mart.run_log.as_sql(),
    }


def _report_views(namespace: str, year: int) -> dict[str, str]:
    """Return SQL equivalents of the `reports` functions, since a catalog can only persist views as SQL."""
    sales_in_millions = (
        f"round(sum(try_cast(o.total_amount AS {MONEY_TYPE})), -4) / 1000000"
    )
    month_partitions = month_partitions_for_year(year)
    return {
        TOP_DEVICES_VIEW: f"""
            SELECT coalesce(regexp_extract(agent, r'{DEVICE_PATTERN}'), '{UNKNOWN_DEVICE}') AS used_device,
                   count(*) AS login_count
            FROM {namespace}.web_log
            GROUP BY used_device ORDER BY login_count DESC, used_device LIMIT {TOP_DEVICES}
        """,
        MONTHLY_SALES_VIEW: f"""
            SELECT d.month_end_date, d.month_ky, d.year_ky || ' ' || d.month_desc AS month,
                   CAST({sales_in_millions} AS decimal(10,2)) AS monthly_sales_in_million
            FROM {namespace}.fact_orders o JOIN {namespace}.dim_calendar d ON d.id = o.order_date
            WHERE o.delivery_status = '{DELIVERED}' AND d.year_ky = {year}
              AND o.order_month BETWEEN {month_partitions[0]} AND {month_partitions[-1]}
            GROUP BY ALL ORDER BY month_ky
        """,
        POPULAR_PRODUCTS_VIEW: f"""
            WITH parties AS (
                SELECT true AS is_company, cu_id AS party_id, login_name, country FROM {namespace}.dim_company
                UNION ALL
                SELECT false, do_id, login_name, country FROM {namespace}.dim_customer
            ), logins AS (
                SELECT /*+ REBALANCE */ username, count(*) AS hits FROM {namespace}.web_log GROUP BY username
            ), most_active AS (
                SELECT country FROM parties JOIN logins ON username = login_name
                GROUP BY country ORDER BY sum(hits) DESC, country NULLS LAST LIMIT 1
            ), sales AS (
                SELECT o.prod_id, CAST({sales_in_millions} AS decimal(38,2)) AS total_sales_inmillion
                FROM {namespace}.fact_orders o
                JOIN parties b ON b.party_id = o.buyer AND b.is_company = (o.order_type = '{PURCHASE}')
                JOIN {namespace}.dim_company s ON s.cu_id = o.seller
                WHERE o.delivery_status = '{DELIVERED}'
                  AND coalesce(b.country, s.country) = (SELECT country FROM most_active)
                GROUP BY o.prod_id
            )
            SELECT prod_id, description, total_sales_inmillion FROM sales LEFT JOIN {namespace}.dim_product USING (prod_id)
        """,
    }
