"""Storage layout and snapshots for the mart's star schema."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quaymart.operators.lookups import dimension_members, build_party_lookup
from quaymart.operators.sets import union_all
from quaymart.plans.run_log import RunLog, RunRefused
from quaymart.plans.weblog import WebLog
from quaymart.schemas import (
    CALENDAR,
    COMPANY,
    CUSTOMER,
    ORDER_FACT,
    ORDERS,
    PRICE,
    PRICE_HISTORY,
    TABLES,
    Table,
    dimension_schema,
)
from quaymart.sources.scratch import create_scratch_folder
from quaymart.sources.tables import PartitionSpec, StoredTable

JOBS = (
    "load_batch",
    *(f"load_{table.name}" for table in TABLES),
    "load_weblog",
    "load_calendar",
)

# Orders with a null date or a date outside 2000-2099 go to partition 0, which bounds the partition count.
ORDER_MONTH_PARTITION = PartitionSpec(
    "order_month",
    "IF(year(order_date) BETWEEN 2000 AND 2099, year(order_date) * 100 + month(order_date), 0)",
)

# Open versions share one partition. Closed versions are immutable, so past months are never rewritten.
CLOSING_MONTH_PARTITION = PartitionSpec(
    "closing_month", "year(to_date) * 100 + month(to_date)"
)

_FACTS = {
    PRICE: (PRICE_HISTORY, CLOSING_MONTH_PARTITION),
    ORDERS: (ORDER_FACT, ORDER_MONTH_PARTITION),
}
_LOOKUP_KEYS = {
    PRICE: ("cu_key", "prod_key"),
    ORDERS: ("buyer_key", "prod_key", "seller_key"),
}


def month_partitions_for_year(year: int) -> range:
    """Return the possible `order_month` partition values for orders placed in `year`."""
    return range(100 * year + 1, 100 * year + 13) if 2000 <= year <= 2099 else range(1)


class Mart:
    """The data mart's tables, stored under one root directory and versioned by load batch id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.weblog = WebLog(spark, f"{self.path}/weblog")
        self.calendar = StoredTable(spark, f"{self.path}/calendar", CALENDAR)
        self.run_log = RunLog(spark, f"{self.path}/run_log", "LOAD", JOBS)

    def table(self, table: Table) -> StoredTable:
        """Return the target for a source table: a dimension, the price history or the order fact table."""
        schema, partition_spec = _FACTS.get(table) or (dimension_schema(table), None)
        return StoredTable(
            self.spark,
            f"{self.path}/{table.name}",
            schema,
            partition_spec,
            table.surrogate_key,
        )

    def stage(self, table: Table) -> StoredTable:
        """Return the staging table, which holds deduplicated rows with validation results and dimension keys."""
        lookup_keys = dict.fromkeys(_LOOKUP_KEYS.get(table, ()), "bigint")
        schema = {**table.reject_schema, **lookup_keys, "loaded_at": "timestamp_ntz"}
        return StoredTable(self.spark, f"{self.path}/stage/{table.name}", schema)

    def rejects(self, table: Table) -> StoredTable:
        """Return the table of rejected rows, which each load overwrites."""
        return StoredTable(
            self.spark, f"{self.path}/rejects/{table.name}", table.reject_schema
        )

    def members(self, dimension: Table) -> DataFrame:
        """Return the dimension members loaded so far, in the format used for key lookups."""
        return dimension_members(self.table(dimension).read(), dimension)

    def loaded_through(self, table: Table) -> date | None:
        """Return the table's high watermark: the date of its latest loaded extract."""
        as_of = self.table(table).notes().get("as_of")
        return date.fromisoformat(as_of) if as_of else None

    def refuse_older(self, table: Table, extract_date: date) -> None:
        high_watermark = self.loaded_through(table)
        if high_watermark and extract_date < high_watermark:
            raise RunRefused(
                f"{table.name} already holds {high_watermark}; loading {extract_date} would overwrite newer rows"
            )

    def unused_folders(self) -> list[str]:
        """List the data directories no longer needed by readers of the latest snapshot or by an open batch."""
        table_getters = (self.table, self.stage, self.rejects)
        return [
            path
            for table in TABLES
            for get_table in table_getters
            for path in get_table(table).unused_folders()
        ]

    def latest_batch(self) -> int:
        """Return the highest batch id written to any table."""
        stored_tables = [
            *map(self.stage, TABLES),
            *map(self.table, TABLES),
            self.weblog.lines,
            self.calendar,
        ]
        return max(table.latest_batch() for table in stored_tables)

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of the mart for readers, excluding any unfinished batch."""
        unfinished_batch = self.run_log.unfinished_batch()
        return Snapshot(
            self, unfinished_batch.id - 1 if unfinished_batch else self.latest_batch()
        )


class Snapshot:
    """All tables of a mart as of one batch. Remains valid through the next batch; after that, take a new snapshot."""

    def __init__(self, mart: Mart, batch_id: int):
        self.spark = mart.spark
        self.batch_id = batch_id
        self._mart = mart

    def table(self, table: Table) -> DataFrame:
        return self._mart.table(table).read(self.batch_id)

    def rejects(self, table: Table) -> DataFrame:
        return self._mart.rejects(table).read(self.batch_id)

    def orders_of_year(self, year: int) -> DataFrame:
        """Read only the fact table partitions that can contain orders placed in `year`."""
        return self._mart.table(ORDERS).read(
            self.batch_id, month_partitions_for_year(year)
        )

    def run_log(self) -> DataFrame:
        return self._mart.run_log.read()

    def parties(self) -> DataFrame:
        return build_party_lookup(self.table(COMPANY), self.table(CUSTOMER))

    def hits(self) -> DataFrame:
        return self._mart.weblog.hits(self.batch_id)

    def rejected_lines(self) -> DataFrame:
        return self._mart.weblog.rejects(self.batch_id)

    def calendar(self) -> DataFrame:
        return self._mart.calendar.read(self.batch_id)

    def row_counts(self, table_names: Collection[str] | None = None) -> DataFrame:
        """Count the loaded and rejected rows per table, optionally limited to `table_names`."""
        datasets = {
            table.name: (self.table(table), self.rejects(table)) for table in TABLES
        }
        datasets["weblog"] = (self.hits(), self.rejected_lines())
        datasets["calendar"] = (self.calendar(), self.spark.range(0))
        return union_all(
            loaded_rows.selectExpr("true AS kept")
            .union(rejected_rows.selectExpr("false"))
            .selectExpr(
                f"'{name}' AS table_name",
                "count_if(kept) AS row_count",
                "count_if(!kept) AS rejected_count",
            )
            for name, (loaded_rows, rejected_rows) in datasets.items()
            if table_names is None or name in table_names
        )


def open_mart(spark: SparkSession, path: str | None = None) -> Mart:
    """Open the mart at `path`, defaulting to a new scratch directory."""
    return Mart(spark, path or create_scratch_folder(spark, "mart"))
