"""Operational data sources: an archive of dated extracts, or live catalog tables."""

from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.dates import REPORTING_DAY, date_literal
from quaymart.functions.orders import (
    buyer_is_company,
    is_delivered,
    is_purchase,
    is_sale,
)
from quaymart.operators.lookups import build_party_lookup
from quaymart.operators.screening import current_rows, get_valid_rows
from quaymart.operators.sets import union_all
from quaymart.schemas import (
    COMPANY,
    CUSTOMER,
    FILE_LINES,
    ORDERS,
    Schema,
    Table,
    conform,
    to_ddl,
)
from quaymart.sources.access_log import LOG_FILE_GLOB, parse_hits
from quaymart.sources.text_files import name_matches


class Source(Protocol):
    def rows_on(self, table: Table, as_of: date) -> DataFrame:
        """Return a full snapshot of the table on `as_of`, with its declared schema."""


class LiveTables:
    """Operational tables in a Spark catalog, such as a JDBC-backed catalog."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def rows_on(self, table: Table, as_of: date) -> DataFrame:
        """Return the current rows as the extract for `as_of`, since live tables keep no history."""
        return conform(self.spark.table(f"{self.database}.{table.name}"), table.schema)


class Archive:
    """A directory of Parquet tables that retains every extract and text file received.

    `src_<table>.parquet` has the table's columns and an `extract_date`. `weblog_lines.parquet`
    and `order_file_lines.parquet` store text files, one row per line.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, name: str, schema: Schema) -> DataFrame:
        return self.spark.read.schema(to_ddl(schema)).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def extracts(self, table: Table) -> DataFrame:
        """Return the rows of all of the table's extracts, with their `extract_date`."""
        return self.read(f"src_{table.name}", table.dated_schema)

    def extract_dates(self, *tables: Table) -> list[date]:
        """Return the distinct extract dates across the given tables, in ascending order."""
        return sorted(
            row.extract_date for row in self._dates(tables).distinct().collect()
        )

    def latest_date(self, *tables: Table) -> date:
        """Return the latest extract date, or `REPORTING_DAY` as an arbitrary default if there are no rows."""
        return (
            self._dates(tables).agg(F.max("extract_date")).first()[0] or REPORTING_DAY
        )

    def extract_on(self, table: Table, extract_date: date) -> DataFrame:
        return self.extracts(table).filter(
            F.col("extract_date") == date_literal(extract_date)
        )

    def extracts_before(self, table: Table, cutoff_date: date) -> DataFrame:
        return self.extracts(table).filter(
            F.col("extract_date") < date_literal(cutoff_date)
        )

    def latest_extract(self, table: Table) -> DataFrame:
        return self.extract_on(table, self.latest_date(table))

    def rows_on(self, table: Table, as_of: date) -> DataFrame:
        return self.extract_on(table, as_of).drop("extract_date")

    def sound(self, table: Table) -> DataFrame:
        return get_valid_rows(self.extracts(table), table)

    def current(self, table: Table) -> DataFrame:
        return current_rows(self.extracts(table), table)

    def current_orders(self) -> DataFrame:
        """Return current orders with `is_delivered`, `is_purchase`, `is_sale` and `buyer_is_company`.

        The flags are computed before aggregation. Jobs that use them instead of the string columns
        shuffle only fixed-width rows, which Spark can aggregate without sorting.
        """
        flags = {
            "is_delivered": is_delivered(),
            "is_purchase": is_purchase(),
            "is_sale": is_sale(),
            "buyer_is_company": buyer_is_company(),
        }
        return current_rows(self.extracts(ORDERS).withColumns(flags), ORDERS)

    def current_parties(self) -> DataFrame:
        return build_party_lookup(self.current(COMPANY), self.current(CUSTOMER))

    def server_lines(self) -> DataFrame:
        """Return the lines of all files in the web server's directory, including non-log files."""
        return self.read("weblog_lines", FILE_LINES)

    def log_lines(self) -> DataFrame:
        return self.server_lines().filter(name_matches(LOG_FILE_GLOB))

    def hits(self) -> DataFrame:
        return parse_hits(self.log_lines())

    def order_file_lines(self) -> DataFrame:
        return self.read("order_file_lines", FILE_LINES)

    def _dates(self, tables: tuple[Table, ...]) -> DataFrame:
        return union_all(
            self.extracts(table).select("extract_date") for table in tables
        )
