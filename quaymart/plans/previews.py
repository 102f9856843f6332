"""Dry runs that preview each step of loading the latest extract.

When a load rejects or changes more rows than expected, use these to find the step and rows involved. They
reuse the load's own transformations on a scratch mart containing all data prior to that extract.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.dates import OPEN_END_DATE, date_literal, is_recently_updated
from quaymart.functions.money import order_total
from quaymart.functions.rows import all_not_null, changed_columns, as_struct
from quaymart.operators.id_sets import IdSet
from quaymart.operators.lookups import (
    MembersProvider,
    with_buyer_key,
    with_price_keys,
    with_product_and_seller_keys,
)
from quaymart.operators.merges import INSERTED, UPDATED, with_load_time
from quaymart.operators.screening import (
    filter_accepted,
    distinct_rows,
    find_null_or_duplicate_ids,
    rejected,
)
from quaymart.plans.loading import (
    TABLE_DEPENDENCIES,
    backfill,
    load,
    merge_table,
    validate_extracts,
    with_text_end_date,
)
from quaymart.plans.mart import Mart, open_mart
from quaymart.schemas import (
    AUDIT_COLUMNS,
    COMPANY,
    CUSTOMER,
    ORDERS,
    PRICE,
    PRODUCT,
    Table,
    conform,
)
from quaymart.sources.archive import Archive
from quaymart.sources.tables import StoredTable


class DryRun:
    """Compute the load of one table's latest extract without writing the result."""

    def __init__(self, spark: SparkSession, source_dir: str, table: Table):
        self.table = table
        self.archive = Archive(spark, source_dir)
        self.as_of = self.archive.latest_date(table)
        self.extract = self.archive.extract_on(table, self.as_of)

    @cached_property
    def mart(self) -> Mart:
        """A scratch mart loaded with the dimensions that the table depends on."""
        mart = open_mart(self.archive.spark)
        backfill(mart, self.archive, TABLE_DEPENDENCIES[self.table])
        return mart

    @cached_property
    def target(self) -> StoredTable:
        """The target table before the load."""
        load(
            self.mart, self.table, self.archive.extracts_before(self.table, self.as_of)
        )
        return self.mart.table(self.table)

    def with_keys(
        self, lookup_fn: Callable[[DataFrame, MembersProvider], DataFrame]
    ) -> DataFrame:
        return lookup_fn(with_load_time(self.extract), self.mart.members).drop(
            "loaded_at"
        )

    def vetted(self) -> DataFrame:
        null_or_duplicate_ids = (
            find_null_or_duplicate_ids(self.extract, ORDERS)
            if self.table is ORDERS
            else None
        )
        return validate_extracts(
            self.extract, self.table, self.mart.members, doubtful=null_or_duplicate_ids
        )

    def refused(self) -> DataFrame:
        return rejected(self.vetted()).drop("loaded_at")

    def matched(self) -> DataFrame:
        """Return accepted rows whose ID is in the target, with its surrogate key and a `stored` attribute struct."""
        stored_values = as_struct(self.table.attributes).alias("stored")
        target_df = self.target.read().select(
            *self.table.id, self.table.surrogate_key, stored_values
        )
        return filter_accepted(self.vetted()).join(target_df, list(self.table.id))

    def unmatched(self, target_df: DataFrame) -> DataFrame:
        return (
            filter_accepted(self.vetted())
            .join(target_df, list(self.table.id), "left_anti")
            .select(*self.table.columns)
        )

    def merged(self) -> DataFrame:
        """Return the table's rows after the merge. For the order fact, include only orders in the extract."""
        target_df = self.target.read()
        batch_df = filter_accepted(self.vetted())
        max_key = self.target.notes()["highest_key"]
        if self.table is ORDERS:
            target_df = self.target.rows_with(
                IdSet(self.extract, "order_num"), self.target.latest_batch()
            )
        return merge_table(target_df, batch_df, self.table, max_key)

    def rows(self, action: str) -> DataFrame:
        return self.merged().filter(F.col("action") == action).drop("action")


def source_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read all archived order rows with the declared schema."""
    return Archive(spark, source_dir).extracts(ORDERS)


def conformed_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all archived price rows, projected to the columns used for change detection."""
    comparison_schema = {
        name: data_type
        for name, data_type in PRICE.dated_schema.items()
        if name not in PRICE.ignored
    }
    return conform(Archive(spark, source_dir).extracts(PRICE), comparison_schema)


def recomputed_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each archived order row's source total and the recomputed total that the mart stores."""
    return source_orders(spark, source_dir).select(
        "order_num",
        "extract_date",
        F.col("total_amount").alias("source_total"),
        order_total().alias("total_amount"),
    )


def distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct rows of each customer extract with their occurrence counts."""
    return distinct_rows(Archive(spark, source_dir).extracts(CUSTOMER), CUSTOMER)


def ordered_product_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the product IDs referenced by orders, which must exist in the product dimension."""
    return source_orders(spark, source_dir).select("prod_id").distinct()


def recently_updated_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order rows that the delta extract would include."""
    dry_run = DryRun(spark, source_dir, ORDERS)
    return dry_run.extract.filter(is_recently_updated(dry_run.as_of))


def customers_without_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rows rejected for a null ID across all customer extracts."""
    null_id_df = (
        Archive(spark, source_dir).extracts(CUSTOMER).filter(~all_not_null(CUSTOMER.id))
    )
    return distinct_rows(null_id_df, CUSTOMER).withColumn(
        "reject_reason", F.lit("null_key")
    )


def price_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up the company and product keys of each price row. Unmatched keys are null."""
    return DryRun(spark, source_dir, PRICE).with_keys(with_price_keys)


def product_and_seller_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up the product and seller keys of each order row. Unmatched keys are null."""
    resolved_df = DryRun(spark, source_dir, ORDERS).with_keys(
        with_product_and_seller_keys
    )
    return resolved_df.select(
        "order_num", "prod_id", "prod_key", "seller", "seller_key"
    )


def buyer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up the buyer key of each order row in the dimension for its order type."""
    resolved_df = DryRun(spark, source_dir, ORDERS).with_keys(with_buyer_key)
    return resolved_df.select("order_num", "order_type", "buyer", "buyer_key")


def refused_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the price rows that the load would reject, with any resolved keys."""
    return DryRun(spark, source_dir, PRICE).refused()


def refused_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order rows that the load would reject, with any resolved keys."""
    return DryRun(spark, source_dir, ORDERS).refused()


def new_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the accepted products that are not yet in the dimension."""
    dry_run = DryRun(spark, source_dir, PRODUCT)
    return dry_run.unmatched(dry_run.target.read())


def new_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the accepted prices that have no open version in the price history."""
    dry_run = DryRun(spark, source_dir, PRICE)
    return dry_run.unmatched(
        dry_run.target.read().filter(F.col("to_date") == date_literal(OPEN_END_DATE))
    )


def matched_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return existing products that match the extract, with stored and incoming values side by side."""
    stored_exprs = (f"stored.{name} AS stored_{name}" for name in PRODUCT.attributes)
    return (
        DryRun(spark, source_dir, PRODUCT)
        .matched()
        .selectExpr("prod_key", *PRODUCT.columns, *stored_exprs)
    )


def changed_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return existing customers that the extract changes, with the names of the changed columns."""
    matched_df = DryRun(spark, source_dir, CUSTOMER).matched()
    changes = changed_columns(CUSTOMER.attributes, "stored").alias("changed_columns")
    return matched_df.select("do_id", changes).filter("changed_columns != ''")


def overwritten_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the company rows that the load would overwrite, with their new values."""
    return DryRun(spark, source_dir, COMPANY).rows(UPDATED)


def inserted_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the company rows that the load would insert."""
    return DryRun(spark, source_dir, COMPANY).rows(INSERTED)


def product_audit_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's merge action and the resulting audit columns."""
    return (
        DryRun(spark, source_dir, PRODUCT)
        .merged()
        .select("prod_id", "action", "current_flg", *AUDIT_COLUMNS)
    )


def customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's surrogate key after the load and whether it would be newly assigned."""
    merged_df = DryRun(spark, source_dir, CUSTOMER).merged()
    return merged_df.selectExpr("do_id", "do_key", f"action = '{INSERTED}' AS is_new")


def closed_price_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the price versions that the load would close."""
    return with_text_end_date(DryRun(spark, source_dir, PRICE).rows(UPDATED))


def opened_price_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the price versions that the load would open."""
    return with_text_end_date(DryRun(spark, source_dir, PRICE).rows(INSERTED))


def updated_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order rows that the load would update, with their new values."""
    return DryRun(spark, source_dir, ORDERS).rows(UPDATED)


def inserted_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order rows that the load would insert."""
    return DryRun(spark, source_dir, ORDERS).rows(INSERTED)
