"""Backfill the order fact table from archived order files of earlier years."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.dates import timestamp_ntz_literal, date_literal
from quaymart.plans.catalog_views import refresh_published_views
from quaymart.plans.loading import TableLoad, backfill, next_batch_id
from quaymart.plans.mart import Mart, open_mart
from quaymart.plans.publishing import SALES_TABLES
from quaymart.plans.staging import stage_files
from quaymart.schemas import ORDERS
from quaymart.sources.archive import Archive
from quaymart.sources.text_files import restore_text_files


class _InsertOnlyLoad(TableLoad):
    def to_merge(self) -> DataFrame:
        existing_df = self.mart.table(self.table).read(self.batch_id - 1)
        return super().to_merge().join(existing_df, list(self.table.id), "left_anti")


def add_order_files(mart: Mart, input_dir: str, run_time: datetime) -> DataFrame:
    """Insert new orders from a directory of delimited files and return the rejected files.

    The accepted files are validated as a single extract against all dimension members. Existing orders
    are never updated, so the load is idempotent. The mart's loaded-through date is unchanged.
    """
    job = _InsertOnlyLoad(mart, ORDERS, next_batch_id(mart, ORDERS), None, run_time)
    staged = stage_files(mart.spark, input_dir, ORDERS, f"{mart.path}/stage/files")
    job.run(staged.rows.withColumn("extract_date", date_literal(run_time.date())))
    refresh_published_views(mart)
    return staged.refused_files


def backfill_orders(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Load all extracts, then the archived order files; return all orders, flagging those added from the files."""
    archive = Archive(spark, source_dir)
    mart = open_mart(spark, mart_dir)
    backfill(mart, archive, SALES_TABLES)
    backfill_time = datetime.combine(archive.latest_date(*SALES_TABLES), time.max)
    add_order_files(mart, restore_text_files(archive.order_file_lines()), backfill_time)
    output_columns = (
        "order_type",
        "buyer",
        "seller",
        "prod_id",
        "order_date",
        "delivery_status",
        "total_amount",
    )
    is_backfilled = (
        F.col("rcd_insert_dt") == timestamp_ntz_literal(backfill_time)
    ).alias("backfilled")
    return (
        mart.table(ORDERS)
        .read()
        .select("order_key", "order_num", *output_columns, is_backfilled)
    )
