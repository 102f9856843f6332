"""Streaming jobs for table extracts.

An extract is a folder of Parquet files with an `extract_date` column. Move it into the inbox with one atomic
rename: duplicate ids are detected within a micro-batch, so all of an extract's files must arrive together.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaymart.functions.dates import month_key
from quaymart.functions.money import MONEY_TYPE, to_money, zero_if_null, order_total
from quaymart.functions.orders import is_delivered
from quaymart.operators.id_sets import IdSet
from quaymart.operators.screening import (
    filter_accepted,
    find_null_or_duplicate_ids,
    latest_per_id,
    rejected,
    validate_keys,
    get_valid_rows,
)
from quaymart.operators.sets import merge_totals, union_all
from quaymart.plans.loading import PriceHistoryStore, with_text_end_date
from quaymart.plans.mart import ORDER_MONTH_PARTITION
from quaymart.schemas import ORDERS, PRICE, Table, to_ddl
from quaymart.sources.archive import Archive
from quaymart.sources.scratch import discard, materialize, materialized
from quaymart.sources.tables import StoredTable
from quaymart.streaming.job import NO_FILE_AGE_LIMIT, StreamJob
from quaymart.streaming.replay import replay_extracts


def stream_extracts(spark: SparkSession, inbox: str, table: Table) -> DataFrame:
    reader = spark.readStream.schema(to_ddl(table.dated_schema))
    return reader.options(recursiveFileLookup=True, **NO_FILE_AGE_LIMIT).parquet(inbox)


def _filter_new_arrivals(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the latest row for each incoming order, unless the existing row already covers its extract dates."""
    latest_df = latest_per_id(union_all([existing_df, incoming_df]), ORDERS.id)
    # The id is the only equi-join key, so the grouped rows need no further shuffle.
    join_condition = (
        "old.order_num = new.order_num AND old.extract_date >= new.extract_date"
    )
    if "first_seen" in existing_df.columns:
        join_condition += " AND old.first_seen <= new.first_seen"
    return (
        latest_df.alias("new")
        .join(existing_df.alias("old"), F.expr(join_condition), "left_anti")
        .select(*existing_df.columns)
    )


class OrderUpsert(StreamJob):
    """Upserts each order's row from its latest extract, tolerating out-of-order and redelivered extracts."""

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        self.orders = self.table(
            "orders",
            {**ORDERS.dated_schema, "first_seen": "date"},
            ORDER_MONTH_PARTITION,
        )
        self.quarantine = self.appended_table("quarantine", ORDERS.reject_schema)

    def arrivals(self) -> DataFrame:
        return stream_extracts(self.spark, self.inbox, ORDERS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with find_null_or_duplicate_ids(batch_df, ORDERS) as flagged_ids, materialized(
            validate_keys(batch_df, ORDERS, flagged_ids)
        ) as validated_df:
            # A redelivered extract produces the same rejected rows, so skip dates that are already quarantined.
            quarantined_dates_df = (
                self.quarantine.read(batch_id - 1).select("extract_date").distinct()
            )
            self.quarantine.append(
                rejected(validated_df).join(
                    quarantined_dates_df, "extract_date", "left_anti"
                ),
                batch_id,
            )
            incoming_df = filter_accepted(validated_df).withColumn(
                "total_amount", order_total()
            )
            with IdSet(incoming_df, "order_num") as incoming_ids:
                self.orders.upsert(
                    _filter_new_arrivals(
                        self.orders.rows_with(incoming_ids, batch_id - 1), incoming_df
                    ),
                    "order_num",
                    batch_id,
                )

    def result(self) -> DataFrame:
        return self.orders.read()


class PriceHistory(StreamJob):
    """Maintains the SCD Type 2 price history. Extracts must arrive in date order, one or more per micro-batch."""

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        self.book = PriceHistoryStore(spark, f"{self.folder}/history")

    def arrivals(self) -> DataFrame:
        return stream_extracts(self.spark, self.inbox, PRICE)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.book.apply(get_valid_rows(batch_df, PRICE), batch_id)

    def unused_folders(self) -> list[str]:
        return self.book.history.unused_folders()

    def result(self) -> DataFrame:
        previous_price = F.lag("unit_price").over(
            Window.partitionBy(*PRICE.id).orderBy("from_date")
        )
        return with_text_end_date(self.book.history.read()).select(
            *PRICE.id,
            "from_date",
            "to_date",
            *PRICE.attributes,
            previous_price.alias("previous_price"),
        )


class MonthlySales(StreamJob):
    """Maintains delivered sales per month as orders are delivered, amended and returned.

    Each order's latest contribution is stored. An update retracts it and adds the new one, so
    the totals are maintained incrementally rather than recomputed over all orders.
    """

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        base_schema = {
            name: ORDERS.dated_schema[name]
            for name in ("order_num", "extract_date", "order_date")
        }
        self.contributions = self.table(
            "orders",
            {**base_schema, "sold": "boolean", "total": "double"},
            ORDER_MONTH_PARTITION,
        )
        self.totals = self.table(
            "totals",
            {"month_ky": "string", "order_count": "bigint", "sales": MONEY_TYPE},
        )

    def arrivals(self) -> DataFrame:
        return stream_extracts(self.spark, self.inbox, ORDERS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = get_valid_rows(
            batch_df.withColumns({"sold": is_delivered(), "total": order_total()}),
            ORDERS,
        )
        with materialized(
            incoming_df.select(*self.contributions.schema)
        ) as incoming_df, IdSet(incoming_df, "order_num") as incoming_ids:
            existing_df = self.contributions.rows_with(incoming_ids, batch_id - 1)
            updates_df = materialize(_filter_new_arrivals(existing_df, incoming_df))
            self.contributions.upsert(updates_df, "order_num", batch_id)
            superseded_df = existing_df.join(updates_df, "order_num", "left_semi")
            retractions_df = _monthly_totals(superseded_df).selectExpr(
                "month_ky", "-order_count AS order_count", "-sales AS sales"
            )
            totals_df = merge_totals(
                [
                    self.totals.read(batch_id - 1),
                    _monthly_totals(updates_df),
                    retractions_df,
                ],
                ["month_ky"],
            )
            self.totals.replace(totals_df.filter("order_count > 0"), batch_id)
            discard(updates_df)

    def result(self) -> DataFrame:
        return self.totals.read()


def _monthly_totals(contributions_df: DataFrame) -> DataFrame:
    return (
        contributions_df.filter("sold AND order_date IS NOT NULL")
        .groupBy(month_key("order_date").alias("month_ky"))
        .agg(
            F.count("*").alias("order_count"),
            zero_if_null(F.sum(to_money(F.col("total")))).alias("sales"),
        )
    )


def stream_order_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current orders after streaming the newest extract first and the older ones as late data."""
    return replay_extracts(
        Archive(spark, source_dir), ORDERS, OrderUpsert, newest_first=True
    )


def stream_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the price history, including each version's previous price, after streaming all price extracts."""
    return replay_extracts(Archive(spark, source_dir), PRICE, PriceHistory)


def stream_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return delivered sales per month after streaming all order extracts."""
    return replay_extracts(Archive(spark, source_dir), ORDERS, MonthlySales)
