"""Load extracts into the mart.

Every table goes through the same three steps, each of which persists its output: stage the extract with
its validation results and resolved dimension keys, write the rejects, and merge the accepted rows.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.dates import (
    OPEN_END_DATE,
    REPORTING_DAY,
    timestamp_ntz_literal,
    date_literal,
    start_of_day,
    is_recently_updated,
)
from quaymart.functions.money import order_total
from quaymart.operators.id_sets import IdSet
from quaymart.operators.keys import KeySequence
from quaymart.operators.lookups import (
    MembersProvider,
    resolve_order_keys,
    resolve_price_keys,
)
from quaymart.operators.merges import (
    INSERTED,
    UNCHANGED,
    UPDATED,
    merge_scd2,
    merge_overwriting,
    with_load_time,
)
from quaymart.operators.screening import (
    filter_accepted,
    find_null_or_duplicate_ids,
    rejected,
    validate_keys,
    get_valid_rows,
)
from quaymart.plans.catalog_views import refresh_published_views
from quaymart.plans.mart import CLOSING_MONTH_PARTITION, Mart, open_mart
from quaymart.plans.run_log import RunRefused, Step
from quaymart.plans.weblog import selected_log_lines
from quaymart.schemas import (
    COMPANY,
    CUSTOMER,
    DIMENSIONS,
    ORDERS,
    PRICE,
    PRICE_HISTORY,
    PRODUCT,
    Table,
    conform,
)
from quaymart.session import run_concurrently
from quaymart.sources.archive import Archive
from quaymart.sources.scratch import materialized, create_scratch_folder
from quaymart.sources.tables import StoredTable

# Restart bookmarks for a load, in execution order.
STAGED = "AFTER_STG_LOAD"
REJECTS_WRITTEN = "AFTER_REJ_LOAD"
MERGED = "AFTER_TARGET_UPDATE"

# The dimensions that have to be loaded before each table.
TABLE_DEPENDENCIES = {
    **dict.fromkeys(DIMENSIONS, ()),
    PRICE: (PRODUCT, COMPANY),
    ORDERS: DIMENSIONS,
}


def validate_extracts(
    extracts: DataFrame,
    table: Table,
    get_members: MembersProvider,
    run_time: datetime | None = None,
    doubtful: IdSet | None = None,
) -> DataFrame:
    """Deduplicate and validate dated extracts, adding dimension keys and a `reject_reason` for invalid rows."""
    validated_rows = validate_keys(
        conform(extracts, table.dated_schema), table, doubtful
    )
    return resolve_dimension_keys(
        with_load_time(validated_rows, run_time), table, get_members
    )


def resolve_dimension_keys(
    validated_rows: DataFrame, table: Table, get_members: MembersProvider
) -> DataFrame:
    if table is PRICE:
        return resolve_price_keys(validated_rows, get_members)
    if table is ORDERS:
        return resolve_order_keys(validated_rows, get_members)
    return validated_rows


def merge_table(
    target: DataFrame, batch: DataFrame, table: Table, highest_key: int = 0
) -> DataFrame:
    """Return the result of merging a batch of accepted rows into `target`, with an `action` per row."""
    key_sequence = KeySequence(table.surrogate_key, highest_key)
    if table is PRICE:
        dated_batch = batch.withColumn("from_date", F.col("extract_date"))
        return merge_scd2(target, dated_batch, table.id, table.attributes, key_sequence)
    if table is ORDERS:
        tracked_columns = [
            name for name in table.attributes if name != "last_update_dt"
        ]
        return merge_overwriting(
            target,
            batch.withColumn("total_amount", order_total()),
            table.id,
            tracked_columns,
            key_sequence,
        )
    return merge_overwriting(
        target,
        batch.withColumn("current_flg", F.lit("Y")),
        table.id,
        table.attributes,
        key_sequence,
    )


def candidate_end_dates(prices: DataFrame) -> DataFrame:
    """Return every `to_date` a price batch can assign to a version: its extract dates and `OPEN_END_DATE`."""
    return prices.select(
        F.explode(F.array("extract_date", date_literal(OPEN_END_DATE))).alias("to_date")
    )


def _action_counts() -> dict[str, Column]:
    return {
        action: F.expr(f"count_if(action = '{action}')")
        for action in (INSERTED, UPDATED)
    }


def _upsert_orders(
    fact_table: StoredTable,
    batch: DataFrame,
    batch_id: int,
    highest_key: int,
    metadata: dict,
) -> dict[str, int]:
    """Upsert the batch's orders, rewriting only the old and new month partitions of changed rows."""
    merged = merge_table(
        fact_table.rows_with(IdSet(batch, "order_num"), batch_id - 1),
        batch,
        ORDERS,
        highest_key,
    )
    return fact_table.upsert(
        merged.filter(F.col("action") != UNCHANGED),
        "order_num",
        batch_id,
        metadata,
        **_action_counts(),
    )


class TableLoad:
    """Loads one table and its rejects for a single batch.

    Input rows carry an `extract_date` and may span several dates unless `run_time` is given. `as_of` is
    the latest extract date, or None if the load should not be recorded as an extract for any date.
    """

    def __init__(
        self,
        mart: Mart,
        table: Table,
        batch_id: int,
        as_of: date | None,
        run_time: datetime | None = None,
    ):
        if as_of:
            mart.refuse_older(table, as_of)
        self.mart = mart
        self.table = table
        self.batch_id = batch_id
        self.as_of = as_of
        self.run_time = run_time

    def steps(self, read_extracts: Callable[[], DataFrame]) -> list[Step]:
        return [
            Step(STAGED, lambda: self._stage_reading_once(read_extracts())),
            Step(REJECTS_WRITTEN, self.write_rejects),
            Step(MERGED, self.merge),
        ]

    def run(self, extracts: DataFrame) -> dict[str, int]:
        """Run all three steps without recording bookmarks and return the row counts."""
        counts = self.stage(extracts)
        for step_counts in run_concurrently(
            self.mart.spark, [self.write_rejects, self.merge]
        ):
            counts.update(step_counts)
        return counts

    def stage(self, extracts: DataFrame) -> dict[str, int]:
        conformed_rows = conform(extracts, self.table.dated_schema)
        with (
            find_null_or_duplicate_ids(conformed_rows, ORDERS)
            if self.table is ORDERS
            else nullcontext()
        ) as null_or_duplicate_ids:
            return self.mart.stage(self.table).replace(
                validate_extracts(
                    extracts,
                    self.table,
                    self._members,
                    self.run_time,
                    null_or_duplicate_ids,
                ),
                self.batch_id,
                rows_read=F.expr("coalesce(sum(copies), 0)"),
                duplicates=F.expr("coalesce(sum(copies - 1), 0)"),
            )

    def _stage_reading_once(self, extracts: DataFrame) -> dict[str, int]:
        """Stage the extracts, materializing orders first to avoid rescanning text files or live tables."""
        with (
            materialized(extracts) if self.table is ORDERS else nullcontext(extracts)
        ) as df:
            return self.stage(df)

    def staged(self) -> DataFrame:
        return self.mart.stage(self.table).read(self.batch_id)

    def write_rejects(self) -> dict[str, int]:
        return self.mart.rejects(self.table).replace(
            rejected(self.staged()), self.batch_id, rejected=F.count("*")
        )

    def to_merge(self) -> DataFrame:
        return filter_accepted(self.staged())

    def merge(self) -> dict[str, int]:
        """Merge accepted rows, rewriting dimensions in full but only the affected price and order partitions."""
        target = self.mart.table(self.table)
        batch = self.to_merge()
        previous_batch_id = self.batch_id - 1
        highest_key = target.notes(previous_batch_id).get("highest_key", 0)
        metadata = {"as_of": self.as_of.isoformat()} if self.as_of else {}
        if self.table is ORDERS:
            return _upsert_orders(target, batch, self.batch_id, highest_key, metadata)
        if self.table is PRICE:
            month_partitions = target.parts_of(candidate_end_dates(batch))
            merged = merge_table(
                target.read(previous_batch_id, month_partitions),
                batch,
                PRICE,
                highest_key,
            )
            counts = target.replace_parts(
                month_partitions, merged, self.batch_id, metadata, **_action_counts()
            )
            # A price change closes one version and inserts another, so count it only as an update.
            return {**counts, INSERTED: counts[INSERTED] - counts[UPDATED]}
        merged = merge_table(
            target.read(previous_batch_id), batch, self.table, highest_key
        )
        return target.replace(merged, self.batch_id, metadata, **_action_counts())

    def _members(self, dimension: Table) -> DataFrame:
        """Return dimension members. A live run (`run_time` set) sees all of them, regardless of insert time."""
        members = self.mart.members(dimension)
        return (
            members.withColumn("known_since", timestamp_ntz_literal(self.run_time))
            if self.run_time
            else members
        )


def require_no_open_batch(mart: Mart) -> None:
    if mart.run_log.unfinished_batch():
        raise RunRefused("a load batch is still open")


def next_batch_id(mart: Mart, table: Table) -> int:
    """Return the batch id to use when loading a table outside a logged batch."""
    require_no_open_batch(mart)
    return max(mart.table(table).latest_batch() + 1, mart.stage(table).latest_batch())


def load(
    mart: Mart, table: Table, extracts: DataFrame, run_time: datetime | None = None
) -> TableLoad:
    """Load extracts outside a logged batch. Raise if any is older than the table's latest loaded extract."""
    min_date, max_date = extracts.agg(
        F.min("extract_date"), F.max("extract_date")
    ).first()
    if min_date:
        mart.refuse_older(table, min_date)
    job = TableLoad(mart, table, next_batch_id(mart, table), max_date, run_time)
    job.run(extracts)
    refresh_published_views(mart)
    return job


def backfill(mart: Mart, archive: Archive, tables: Sequence[Table]) -> None:
    """Load the archived extracts not yet in the mart, in one pass per table, dimensions first.

    This produces the same rows as loading day by day, at the cost of a single load.
    """
    for tier in (DIMENSIONS, (PRICE, ORDERS)):
        load_tasks = [
            partial(_load_new_extracts, mart, table, archive.extracts(table))
            for table in tier
            if table in tables
        ]
        run_concurrently(mart.spark, load_tasks)


def _load_new_extracts(mart: Mart, table: Table, extracts: DataFrame) -> None:
    high_watermark = mart.loaded_through(table)
    if high_watermark:
        extracts = extracts.filter(F.col("extract_date") > date_literal(high_watermark))
    if not (high_watermark and extracts.isEmpty()):
        load(mart, table, extracts)


def load_from_archive(
    spark: SparkSession, source_dir: str, table: Table, mart_dir: str | None = None
) -> Mart:
    """Backfill a table's earlier extracts, then merge the latest. Use a new mart unless `mart_dir` is given."""
    archive = Archive(spark, source_dir)
    mart = open_mart(spark, mart_dir)
    latest_date = _load_prerequisites(mart, archive, table)
    load(mart, table, archive.extract_on(table, latest_date))
    return mart


def _load_and_read(
    spark: SparkSession, source_dir: str, table: Table, mart_dir: str | None
) -> DataFrame:
    return load_from_archive(spark, source_dir, table, mart_dir).table(table).read()


def _load_prerequisites(mart: Mart, archive: Archive, table: Table) -> date:
    """Load a table's required dimensions and all but its latest extract; return the latest extract date."""
    latest_date = archive.latest_date(table)
    backfill(mart, archive, TABLE_DEPENDENCIES[table])
    _load_new_extracts(mart, table, archive.extracts_before(table, latest_date))
    return latest_date


def with_text_end_date(history: DataFrame) -> DataFrame:
    """Cast `to_date` to string, since `OPEN_END_DATE` is out of range for many client tools."""
    return history.withColumn("to_date", F.col("to_date").cast("string"))


def load_product(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Upsert all extracts into the product dimension (SCD Type 1) and return it."""
    return _load_and_read(spark, source_dir, PRODUCT, mart_dir)


def load_company(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Upsert all extracts into the company dimension (SCD Type 1) and return it."""
    return _load_and_read(spark, source_dir, COMPANY, mart_dir)


def load_customer(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Upsert all extracts into the customer dimension (SCD Type 1) and return it."""
    return _load_and_read(spark, source_dir, CUSTOMER, mart_dir)


def load_price(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Load all price extracts and return the SCD Type 2 price history for known companies and products."""
    return with_text_end_date(_load_and_read(spark, source_dir, PRICE, mart_dir))


def load_orders(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Load all order extracts and return the fact table, with dimension keys resolved and amounts recomputed."""
    return _load_and_read(spark, source_dir, ORDERS, mart_dir)


def load_weblog(
    spark: SparkSession,
    source_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = start_of_day(REPORTING_DAY),
) -> DataFrame:
    """Load the web server log files not yet in the mart and return all hits."""
    mart = open_mart(spark, mart_dir)
    require_no_open_batch(mart)
    mart.weblog.load(selected_log_lines(spark, source_dir), run_time)
    refresh_published_views(mart)
    return mart.weblog.hits().drop("file_name")


def load_orders_delta(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Load and return the order fact table, taking only recently updated orders from the latest extract."""
    archive = Archive(spark, source_dir)
    mart = open_mart(spark, mart_dir)
    as_of = _load_prerequisites(mart, archive, ORDERS)
    delta_load = load(
        mart,
        ORDERS,
        archive.extract_on(ORDERS, as_of).filter(is_recently_updated(as_of)),
    )
    delta_orders = filter_accepted(delta_load.staged()).selectExpr(
        "order_num", "true AS in_delta"
    )
    return (
        mart.table(ORDERS)
        .read()
        .join(delta_orders, "order_num", "left")
        .fillna({"in_delta": False})
        .select(
            "order_num",
            "prod_id",
            "order_date",
            "delivery_status",
            "total_amount",
            "rcd_insert_dt",
            "in_delta",
        )
    )


class PriceHistoryStore:
    """A persisted SCD Type 2 history of list prices by business key only, for use without the dimensions."""

    def __init__(self, spark: SparkSession, path: str):
        schema = {
            name: data_type
            for name, data_type in PRICE_HISTORY.items()
            if not name.endswith("_key")
        }
        self.history = StoredTable(spark, path, schema, CLOSING_MONTH_PARTITION)

    def apply(
        self, prices: DataFrame, batch_id: int, run_day: date | None = None
    ) -> None:
        """Merge valid prices, effective from `run_day` if given, otherwise from each row's `extract_date`."""
        if run_day:
            prices = prices.withColumn("extract_date", date_literal(run_day))
        batch = with_load_time(prices).withColumn("from_date", F.col("extract_date"))
        month_partitions = self.history.parts_of(candidate_end_dates(batch))
        merged = merge_scd2(
            self.history.read(batch_id - 1, month_partitions),
            batch,
            PRICE.id,
            PRICE.attributes,
        )
        self.history.replace_parts(month_partitions, merged, batch_id)


def load_price_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the price history after loading both of the last two extracts on the latest extract date.

    The second run must not close a version that the first one opened that same day.
    """
    archive = Archive(spark, source_dir)
    store = PriceHistoryStore(spark, create_scratch_folder(spark, "prices"))
    extract_dates = archive.extract_dates(PRICE)
    if len(extract_dates) > 2:
        store.apply(
            get_valid_rows(archive.extracts_before(PRICE, extract_dates[-2]), PRICE),
            batch_id=1,
        )
    for batch_id, extract_date in enumerate(extract_dates[-2:], start=2):
        store.apply(
            get_valid_rows(archive.extract_on(PRICE, extract_date), PRICE),
            batch_id,
            run_day=extract_dates[-1],
        )
    return with_text_end_date(store.history.read()).select(
        *PRICE.id, "from_date", "to_date", *PRICE.attributes
    )
