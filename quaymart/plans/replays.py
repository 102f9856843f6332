"""Replay an archive day by day through the other entry points to show what operators and consumers would see."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quaymart.functions.dates import REPORTING_DAY
from quaymart.functions.rows import fingerprint
from quaymart.operators.merges import INSERTED, UNCHANGED, UPDATED
from quaymart.operators.sets import union_all
from quaymart.plans.catalog_views import publish_to_catalog
from quaymart.plans.extraction import landing_area, run_extraction
from quaymart.plans.mart import Mart, open_mart
from quaymart.plans.refresh import (
    LOADS,
    REPLAY_COMPRESSION,
    summarise_batch,
    catch_up,
    daily_server_folders,
    extract_and_load,
    load_landed,
)
from quaymart.plans.reports import (
    MONTHLY_SALES_VIEW,
    POPULAR_PRODUCTS_VIEW,
    TOP_DEVICES_VIEW,
)
from quaymart.schemas import AUDIT_COLUMNS, DIMENSIONS, ORDERS, TABLES
from quaymart.sources.archive import Archive
from quaymart.sources.scratch import create_scratch_folder
from quaymart.sources.text_files import restore_text_files


def _batch_dates(archive: Archive) -> list[date]:
    return archive.extract_dates(*TABLES) or [REPORTING_DAY]


def _unique_mart_name() -> str:
    return f"mart_{uuid4().hex}"


def _order_states(mart: Mart) -> DataFrame:
    """Return each stored order's status, amount and row hash for change detection (collision odds: 1 in 2**64)."""
    fact_df = mart.table(ORDERS).read().drop(*AUDIT_COLUMNS)
    return fact_df.select(
        "order_num",
        "delivery_status",
        "total_amount",
        fingerprint(fact_df.columns).alias("fingerprint"),
    )


def load_batch(
    spark: SparkSession,
    source_dir: str,
    mart_dir: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Land each day's extracts as compressed files, load them, and return per-load metrics for each batch.

    The logs land on the last day. That day also starts with an orders-only load, which shows
    how many orders depend on that day's dimension updates.
    """
    archive = Archive(spark, source_dir)
    mart = open_mart(spark, mart_dir)
    landing = landing_area(spark, compression=compression)
    batch_dates = _batch_dates(archive)
    summaries = []
    for day in batch_dates:
        is_last = day == batch_dates[-1]
        server_folder = (
            restore_text_files(archive.server_lines())
            if is_last
            else create_scratch_folder(spark, "server")
        )
        run_extraction(archive, server_folder, landing, day, datasets=LOADS)
        for load_names in [[ORDERS.name], LOADS] if is_last else [LOADS]:
            summaries.append(
                summarise_batch(mart, load_landed(landing, mart, day, load_names))
            )
    return union_all(summaries)


def mart_refresh_delta(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Load order deltas after the first day, then run a full refresh and return its effect on each order."""
    archive = Archive(spark, source_dir)
    mart = open_mart(spark, mart_dir)
    server_folders = daily_server_folders(archive, _batch_dates(archive))
    first_day = min(server_folders)
    last_day = max(server_folders)
    for day, server_folder in server_folders.items():
        extract_and_load(archive, server_folder, mart, day, order_delta=day > first_day)
    before_df = _order_states(mart).alias("old")
    extract_and_load(archive, server_folders[last_day], mart, last_day)
    after_df = _order_states(mart).alias("new")
    return after_df.join(before_df, "order_num", "left").selectExpr(
        "order_num",
        "old.delivery_status AS delta_status",
        "old.total_amount AS delta_amount",
        "new.delivery_status",
        "new.total_amount",
        f"""CASE WHEN old.fingerprint IS NULL THEN '{INSERTED}'
                 WHEN old.fingerprint = new.fingerprint THEN '{UNCHANGED}' ELSE '{UPDATED}' END AS recovery""",
    )


def publish_mart(
    spark: SparkSession,
    source_dir: str,
    mart_dir: str | None = None,
    name: str | None = None,
    as_of: date = REPORTING_DAY,
) -> DataFrame:
    """Publish a mart, refresh it day by day, and query its row counts and reports from a new session."""
    mart, name = open_mart(spark, mart_dir), name or _unique_mart_name()
    publish_to_catalog(mart, name, as_of)
    catch_up(Archive(spark, source_dir), mart)

    views_by_table = {
        table.name: f"{'dim' if table in DIMENSIONS else 'fact'}_{table.name}"
        for table in TABLES
    }
    views_by_table |= {"weblog": "web_log", "calendar": "dim_calendar"}
    metric_specs = [
        *(
            (table, "'rows'", "count(*)", f"{name}.{view}")
            for table, view in views_by_table.items()
        ),
        (
            "report_top_devices",
            "used_device",
            "login_count",
            f"{name}_reports.{TOP_DEVICES_VIEW}",
        ),
        (
            "report_monthly_sales",
            "month_ky",
            "monthly_sales_in_million",
            f"{name}_reports.{MONTHLY_SALES_VIEW}",
        ),
        (
            "report_popular_products",
            "prod_id",
            "total_sales_inmillion",
            f"{name}_reports.{POPULAR_PRODUCTS_VIEW}",
        ),
    ]
    return spark.newSession().sql(
        " UNION ALL ".join(
            f"SELECT '{label}' AS object_name, string({item}) AS item, {metric}::decimal(38,2) AS figure FROM {view}"
            for label, item, metric, view in metric_specs
        )
    )


def publish_load_audit(
    spark: SparkSession,
    source_dir: str,
    mart_dir: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Publish a mart, load its tables day by day, and query the latest reject counts and status from a new session."""
    archive = Archive(spark, source_dir)
    mart = open_mart(spark, mart_dir)
    landing = landing_area(spark, compression=REPLAY_COMPRESSION)
    name, table_names = name or _unique_mart_name(), [table.name for table in TABLES]
    publish_to_catalog(mart, name)
    for day in _batch_dates(archive):
        run_extraction(archive, None, landing, day, datasets=table_names)
        load_landed(landing, mart, day, table_names)

    rejects_sql = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, reject_reason FROM {name}_audit.rejects_{table}"
        for table in table_names
    )
    return spark.newSession().sql(f"""
        WITH reasons AS (
            SELECT table_name, reject_reason, count(*) AS refused FROM ({rejects_sql}) GROUP BY ALL
        ), loads AS (
            SELECT substr(job_name, length('load_') + 1) AS table_name, max(struct(batch_id, attempt, status)) AS newest
            FROM {name}_audit.run_log GROUP BY ALL
        )
        SELECT table_name, reject_reason, coalesce(refused, 0) AS rejected_count, newest.batch_id, newest.status
        FROM loads LEFT JOIN reasons USING (table_name)
        WHERE table_name IN {tuple(table_names)}
    """)
